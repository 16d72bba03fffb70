"""Text encoding with the ``tokenizers`` library, with caching so that each distinct word is tokenized only once."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from erario.llm.kernels.batches import lengths_to_offsets

# The cache is cleared when its pieces exceed this many bytes.
_MEMORY_BYTES = 2**24
_PIECES_PER_CALL = 64
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)


def get_encoder(tokenizer_json: str) -> "Encoder":
    """Return the fastest encoder that produces exactly the same token ids as the given tokenizer."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    words_are_independent = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
    )
    return (PieceEncoder if words_are_independent else Encoder)(tokenizer_json)


class Encoder:
    """Encodes whole texts without adding special tokens. Invalid UTF-8 bytes are replaced with U+FFFD."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids_by_text = [np.array(self._ids(text), np.uint32) for text in texts]
        return np.concatenate(ids_by_text), np.array([len(ids) for ids in ids_by_text])

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids


class PieceEncoder(Encoder):
    """Caching encoder for byte-level BPE, which never merges a word with the whitespace, comma or full stop after it.

    Texts are split into *pieces* at those boundaries. Token ids are cached per piece and concatenated for each text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces.nbytes > _MEMORY_BYTES:
            self._forget()
        content = b"".join(texts)
        text_offsets = lengths_to_offsets(map(len, texts))
        splits = self._cuts(content, text_offsets)
        if not content:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, *map(pa.py_buffer, (splits, content))],
        )
        # Cached pieces come first so that their dictionary indices stay stable.
        dict_encoded = pc.dictionary_encode(
            pa.chunked_array([self._pieces, pieces])
        ).chunks[-1]
        self._remember(dict_encoded.dictionary)
        piece_ids = self._piece_ids.take(dict_encoded.indices)
        return piece_ids.values.to_numpy(), np.diff(
            piece_ids.offsets.to_numpy()[splits.searchsorted(text_offsets)]
        )

    def _cuts(self, content: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece, followed by the end offset of the last one."""
        data = np.frombuffer(content, np.uint8)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[2:-1] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
            data[1:-1] > ord(" ")
        )
        after_multibyte = np.flatnonzero(is_split[2:-1] & (data[1:-1] > 0x7F))
        is_split[
            after_multibyte[np.isin(data[after_multibyte], _UNICODE_SPACE_BYTES)] + 2
        ] = False
        punctuation = 1 + np.flatnonzero(
            is_split[2:-1] & ((data[1:-1] == ord(",")) | (data[1:-1] == ord(".")))
        )
        is_split[
            punctuation[
                (data[punctuation - 1] >= ord("a"))
                & (data[punctuation - 1] <= ord("z"))
            ]
        ] = True
        # Added tokens have their own matching rules, so texts that contain one are not split.
        for token in self._added:
            stop = 0
            while (match_offset := content.find(token, stop)) >= 0:
                start, stop = text_offsets[
                    text_offsets.searchsorted(match_offset, "right") - 1 :
                ][:2]
                is_split[start:stop] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _remember(self, pieces: pa.Array) -> None:
        """Encode and cache the new pieces. ``pieces`` must start with those already cached."""
        uncached = pieces[len(self._pieces) :]
        is_batchable = pc.match_substring_regex(
            uncached, r"(?s)\A[ \n].*([!-~]|[\xC3-\xDF][\x80-\xBF])\z"
        )
        for token in self._added:
            is_batchable = pc.and_not(is_batchable, pc.match_substring(uncached, token))
        batched_ids = self._encode_together(uncached.filter(is_batchable))
        unbatched_ids = self._encode_apart(uncached.filter(pc.invert(is_batchable)))
        new_ids = pa.concat_arrays([unbatched_ids, batched_ids]).take(
            pc.sort_indices(pc.sort_indices(is_batchable))
        )
        self._pieces, self._piece_ids = pieces, pa.concat_arrays(
            [self._piece_ids, new_ids]
        )

    def _encode_together(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in concatenated batches to reduce tokenizer calls.

        Each piece must start with whitespace and end with a word, so the tokenizer splits at the same boundaries.
        """
        batches = pa.LargeListArray.from_arrays(
            [*range(0, len(pieces), _PIECES_PER_CALL), len(pieces)], pieces
        )
        ids = self._encode_apart(
            pc.binary_join(batches, pa.scalar(b"", pieces.type))
        ).values.to_numpy()
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        piece_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        if token_offsets[-1] != piece_offsets[-1]:
            return self._encode_apart(pieces)
        return pa.LargeListArray.from_arrays(
            token_offsets.searchsorted(piece_offsets), ids
        )

    def _encode_apart(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(piece) for piece in pieces.to_pylist()], _TOKEN_IDS_TYPE
        )

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], pa.large_binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
