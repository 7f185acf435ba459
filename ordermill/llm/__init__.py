"""Operators that turn a collection of documents into training data for a language model.

They read ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented. All other columns are ignored,
regardless of name. Nothing else in the library depends on this package.
"""

from ordermill.session import pickle_module_by_value

pickle_module_by_value(__name__)
