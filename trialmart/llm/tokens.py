"""Tokenize texts with a cache, so that each distinct word is encoded only once."""

import os
from collections.abc import Callable, Iterator
from functools import cache, cached_property, partial
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from trialmart.llm.arrays import counts_to_offsets, split_into_batches

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

_BYTES_PER_STEP = 4 * 2**20
_STEMS_PER_CALL = 200
_REMEMBERED_BYTES = 48 * 2**20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})

# Matches the most common words: a Latin-letter stem with optional trailing punctuation. Other words are cached as is.
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-&(-/:;?]*)$"
# Matches the most common chunks, which the byte-level pre-tokenizer regex does not split further.
_PLAIN_CHUNK_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_SELF_CHECK_TEXT = " It's  a\tTest:\r\n\n12 34 CAFÉ, ,\x0bunheardofwords?!\x0c. "


def _find_chunk_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where the byte-level pre-tokenizer regex splits regardless of wider context.

    A split occurs at a space or newline after a visible character, at a space before one, and at punctuation or a
    digit after a letter. Only ASCII is considered, since other bytes may be part of a whitespace character. The end
    offset is included.
    """
    is_visible = data - 0x21 < 94
    is_space = data == 0x20
    is_letter = (data | 0x20) - 0x61 < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= (
        is_visible[:-1] & (is_space[1:] | (data[1:] == 0x0A))
        | is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    )
    return np.flatnonzero(is_boundary)


@cache
def _build_byte_alphabet() -> np.ndarray:
    """Map bytes to code points: printable bytes map to themselves, the rest to consecutive code points from 256."""
    code_points = np.arange(256, dtype="<u2")
    is_unprintable = ~np.isin(code_points, list(map(ord, ByteLevel.alphabet())))
    code_points[is_unprintable] = 256 + np.arange(is_unprintable.sum())
    return code_points


def _to_byte_level_string(data: bytes) -> str:
    """Convert bytes to the string representation used in a byte-level tokenizer's vocabulary."""
    return (
        _build_byte_alphabet()
        .take(np.frombuffer(data, np.uint8))
        .tobytes()
        .decode("utf-16-le")
    )


def _batch_words(words: list) -> Iterator[list]:
    return (
        words[start : start + _STEMS_PER_CALL]
        for start in range(0, len(words), _STEMS_PER_CALL)
    )


def _pack_token_ids(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, ends) * ID_TYPE.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(ends), [None, *map(pa.py_buffer, (offsets, ids))]
    )


def _unpack_token_ids(
    packed_ids: pa.Array, first_word_indices: np.ndarray
) -> list[np.ndarray]:
    _, word_offsets, data = packed_ids.buffers()
    bounds = (
        np.frombuffer(word_offsets, np.int64)[first_word_indices] // ID_TYPE.itemsize
    )
    return np.split(np.frombuffer(data, ID_TYPE, bounds[-1]), bounds[1:-1])


class Encoder:
    """Caching wrapper for a `tokenizers` tokenizer file. It holds the file's content, so executors need no copy.

    If the tokenizer ignores whitespace and case and marks word endings, a text's token ids are the concatenated ids
    of its words, and caching words per task is many times faster than encoding whole texts. The same applies to a
    byte-level tokenizer, with each word including its leading space. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str | None = None):
        """Read the tokenizer file at `path`, which defaults to `$TOKENIZER_DIR/word_bpe_49k.json`."""
        tokenizer_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = tokenizer_file.read_text(encoding="utf-8")
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array([(token or "").endswith(suffix) for token in tokens])

    @cached_property
    def _goes_by_word(self) -> bool:
        expected_ids = self._encode([_SELF_CHECK_TEXT.encode()])
        return self._ends_word.any() and np.array_equal(
            self._encode_by_word(pa.array([_SELF_CHECK_TEXT])), expected_ids
        )

    @cached_property
    def _goes_by_chunk(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and isinstance(model, BPE)
            and pre_tokenizer.use_regex
            and self._tokenizer.normalizer is None
            and not (
                pre_tokenizer.add_prefix_space
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(self._tokenizer.token_to_id, ByteLevel.alphabet())
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array([len(token or "") for token in tokens])

    @cached_property
    def _merger(self) -> Tokenizer:
        """A tokenizer that applies only the BPE model, to `_to_byte_level_string` output with one chunk per line."""
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        bpe_tokenizer.pre_tokenizer = CharDelimiterSplit(_to_byte_level_string(b"\n"))
        return bpe_tokenizer

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        return pa.array(
            (self._encode([word])[0].tobytes() for word in words), pa.large_binary()
        )

    def _encode_stems(self, stems: list[bytes]) -> pa.Array:
        """Encode stems in batches to reduce call overhead, then split on each stem's single end-of-word token."""
        lines = (
            b" ".join(stems[start : start + _STEMS_PER_CALL])
            for start in range(0, len(stems), _STEMS_PER_CALL)
        )
        ids = np.concatenate([self._encode([line])[0] for line in lines])
        return _pack_token_ids(ids, np.flatnonzero(self._ends_word[ids]) + 1)

    def _by_chunk(
        self, encodings: Iterator[Encoding], chunk_sizes: list[int]
    ) -> pa.Array:
        """Pack token ids per chunk. Tokens cover the input bytes exactly, so byte lengths give the chunk boundaries."""
        ids = np.concatenate(
            [
                np.zeros(0, ID_TYPE),
                *(np.array(encoding.ids, ID_TYPE) for encoding in encodings),
            ]
        )
        return _pack_token_ids(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), np.cumsum(chunk_sizes))
            + 1,
        )

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        """Encode chunks in batches. Plain chunks skip the pre-tokenizer regex, which costs as much as the merges."""
        is_plain = pc.match_substring_regex(
            pa.array(chunks, pa.binary()).view(pa.string()), _PLAIN_CHUNK_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_chunks = list(compress(chunks, is_plain.tolist()))
        other_chunks = [
            chunk.decode(errors="replace")
            for chunk in compress(chunks, (~is_plain).tolist())
        ]

        apply_bpe = partial(self._merger.encode_batch_fast, add_special_tokens=False)
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        parts = [
            self._by_chunk(
                (encode([batch])[0] for batch in _batch_words(other_chunks)),
                [len(chunk.encode()) for chunk in other_chunks],
            ),
            self._by_chunk(
                (
                    apply_bpe([_to_byte_level_string(b"\n".join(batch))])[0]
                    for batch in _batch_words(plain_chunks)
                ),
                [*map(len, plain_chunks)],
            ),
        ]
        indices = (
            np.where(
                is_plain, len(other_chunks) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _recall(
        self, words: pa.Array, encode: Callable[[list[bytes]], pa.Array]
    ) -> pa.Array:
        """Look up each word's packed token ids, encoding and caching any cache misses. Nulls are preserved."""
        unique_words = words.drop_null().unique()
        cached = self._known.filter(pc.is_in(self._known["word"], unique_words))
        misses = unique_words.filter(pc.invert(pc.is_in(unique_words, cached["word"])))
        if len(misses):
            new_entries = pa.table(
                [misses, encode(misses.cast(pa.binary()).to_numpy(False).tolist())],
                schema=_WORD_CACHE_SCHEMA,
            )
            self._known, cached = pa.concat_tables(
                [self._known, new_entries]
            ), pa.concat_tables([cached, new_entries])
        return cached["ids"].combine_chunks().take(pc.index_in(words, cached["word"]))

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        stems, tails = pc.extract_regex(
            dict_encoded.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        stem_ids = self._recall(pc.utf8_lower(stems), self._encode_stems)
        remainder_ids = self._recall(
            pc.coalesce(tails, dict_encoded.dictionary), self._encode_words
        )
        ids_by_word = pc.binary_join_element_wise(
            stem_ids,
            remainder_ids,
            pa.scalar(b"", pa.large_binary()),
            null_handling="replace",
        )
        return _unpack_token_ids(
            ids_by_word.take(dict_encoded.indices), words.offsets.to_numpy()
        )

    def _encode_by_chunk(self, texts: pa.Array) -> list[np.ndarray]:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        data = b"".join(raw_texts)
        text_starts = counts_to_offsets(list(map(len, raw_texts)))
        chunk_starts = _find_chunk_starts(np.frombuffer(data, np.uint8), text_starts)
        buffers = [
            None,
            pa.py_buffer(chunk_starts.astype(np.int32)),
            pa.py_buffer(data),
        ]
        dict_encoded = pa.Array.from_buffers(
            pa.string(), len(chunk_starts) - 1, buffers
        ).dictionary_encode()
        ids_by_chunk = self._recall(dict_encoded.dictionary, self._encode_chunks).take(
            dict_encoded.indices
        )
        # A chunk boundary could fall inside an added token, so the rare texts that contain one are encoded whole.
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return [
            (
                self._encode([text])[0]
                if any(token in text for token in added_tokens)
                else ids
            )
            for text, ids in zip(
                raw_texts,
                _unpack_token_ids(
                    ids_by_chunk, np.searchsorted(chunk_starts, text_starts)
                ),
            )
        ]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without adding special tokens. A null text yields an empty array."""
        texts = texts.fill_null("")
        for batch_slice in split_into_batches(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_STEP
        ):
            if self._known.nbytes > _REMEMBERED_BYTES:
                self._known = _WORD_CACHE_SCHEMA.empty_table()
            if self._goes_by_word:
                yield from self._encode_by_word(texts[batch_slice])
            elif self._goes_by_chunk:
                yield from self._encode_by_chunk(texts[batch_slice])
            else:
                yield from (
                    self._encode([text.as_py()])[0]
                    for text in texts[batch_slice].cast(pa.binary())
                )
