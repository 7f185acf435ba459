"""Whole-document tokenization using any tokenizer file supported by the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from ordermill.llm.arrays import lengths_to_bounds
from ordermill.llm.texts import Texts, to_binary_array, byte_set, split_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_BYTES = 4 << 20
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 256

_SEPARATORS = byte_set(b" \n")
# Possible UTF-8 lead bytes of control and whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


class Encoder:
    """A caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    Byte-level BPE never merges a space or newline with the preceding text when a visible character follows it.
    Texts are split at these boundaries, and each distinct word is encoded only once. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(tokenizer.model, models.BPE)
            and tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.isascii() and token.content.split() == [token.content]
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )
        self._visible = ~byte_set(
            _WHITESPACE_LEAD_BYTES
            + b"".join(token.content.encode()[:1] for token in added_tokens)
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the boundary offsets of each text's ids."""
        splits = np.zeros(len(texts.data) + 1, dtype=bool)
        if self._by_word:
            splits[:-2] = (
                texts.translated(_SEPARATORS)[:-1] & texts.translated(self._visible)[1:]
            )
            splits[texts.bounds - 1] = False
        splits[texts.bounds] = True
        splits = np.flatnonzero(splits)
        words = to_binary_array(texts.data, splits).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, texts.bounds)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > REMEMBERED_WORDS or self._words.nbytes > 16 * CHUNK_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        data, bounds = Texts.of(words)
        joinable = (
            (np.diff(bounds) > 1) & _SEPARATORS[data[bounds[:-1]]] & self._by_word
        )
        joinable[joinable] = self._visible[data[bounds[:-1][joinable] + 1]]
        for mask, encode in (
            (joinable, self._encode_joined),
            (~joinable, self._encode_each),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
            self._ids = pa.concat_arrays([self._ids, encode(words.take(cache_misses))])
        return self._ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.large_string()).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words in one call, then split the ids by word using each token's byte length."""
        data, bounds = Texts.of(words)
        ids = self._encode_each(
            to_binary_array(data, np.append(bounds[:-1:WORDS_PER_CALL], bounds[-1]))
        ).values
        return pa.LargeListArray.from_arrays(
            np.searchsorted(
                lengths_to_bounds(self._token_bytes[ids.to_numpy()]), bounds
            ),
            ids,
        )


def map_tokens(
    docs: DataFrame,
    to_rows: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents in chunks and return the rows produced by ``to_rows(documents, ids, bounds)`` for each chunk.

    ``tokenizer_file`` is read on the driver and broadcast, since its size depends only on the vocabulary. It
    defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in split_batches(batches, CHUNK_BYTES):
            # Workers retain broadcast values between tasks, so storing the encoder here preserves its word cache.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
            yield to_rows(
                chunk, *broadcast.value["encoder"].encode(Texts.of(chunk["text"]))
            )

    return docs.mapInArrow(encode_chunks, schema)
