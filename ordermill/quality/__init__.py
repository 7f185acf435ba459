"""Type casting, validation rules and duplicate detection that route raw lines to silver or the dead-letter table."""
