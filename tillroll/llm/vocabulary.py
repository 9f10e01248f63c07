"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file into arrays."""

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

NO_MERGE = np.iinfo(np.int32).max

# Allowed values by JSON path. These are required for the encoder to produce the same ids as the original library.
_SUPPORTED_SETTINGS = {
    ("model", "type"): ["BPE"],
    ("model", "dropout"): [None, 0],
    ("model", "continuing_subword_prefix"): [None, ""],
    ("model", "end_of_word_suffix"): [None, ""],
    ("model", "ignore_merges"): [None, False],
    ("normalizer", "type"): [None],
    ("pre_tokenizer", "type"): ["ByteLevel"],
    ("pre_tokenizer", "add_prefix_space"): [False],
    ("pre_tokenizer", "use_regex"): [None, True],
}


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: ``tokens[i]`` holds the bytes of id ``i``; rank ``r`` merges ``pairs[r]`` into ``merged[r]``."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def parse(cls, content: bytes | str) -> "Vocabulary":
        """Parse ``tokenizer.json`` content, accepting only plain byte-level BPE. Truncation and padding are ignored."""
        config = json.loads(content)
        for (section, key), allowed in _SUPPORTED_SETTINGS.items():
            if (value := (config.get(section) or {}).get(key)) not in allowed:
                raise ValueError(
                    f"only plain byte-level BPE is supported, but {section}.{key} is {value!r}"
                )
        added_tokens = config.get("added_tokens") or []
        if any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "added tokens that depend on their surroundings are not supported"
            )

        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        added_vocab = {token["content"].encode(): token["id"] for token in added_tokens}
        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in added_vocab.items()
        }
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        keep_mask = ~pairs.duplicated(keep="last")
        return cls(
            tokens=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pairs=pairs[keep_mask],
            merged=np.array([vocab[left + right] for left, right in merges], np.int32)[
                keep_mask
            ],
            added=added_vocab,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each (left, right) pair of token ids, or ``NO_MERGE`` if it has none."""
        indices = self.pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)
        return np.where(indices < 0, NO_MERGE, indices).astype(np.int32)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map BPE characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards, in order."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }
