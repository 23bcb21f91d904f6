"""Token ids from the files of byte-level tokenizers, encoded by tiktoken.

A byte-level vocabulary numbers its tokens in the order in which they were merged, so a token's id is its rank, and
tiktoken gives the same ids as the tokenizers library at a fraction of its cost. Vocabularies that mark the end of a word
have tokens such as ``in</w>``: here the mark is a byte behind the word, and the merges of a last letter with it come first.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib

import numpy as np

# How byte-level vocabularies that keep white space split a text.
SPACED_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# What stands between words of letters where all else is ASCII: endings such as 's, digits, and runs of other signs. It
# starts with one class of characters, which Python finds fast.
SIGNS = r"!-/:-@\[-`{-~\x01-\x08\x0e-\x1f\x7f"
ASCII_BETWEEN = re.compile(rf"[0-9{SIGNS}](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<=[0-9])|(?<![0-9])[{SIGNS}]*)")
ASCII_SPACE = " \t\n\v\f\r"
# Stands for the end of a word; a text that holds it is encoded by the tokenizers library.
END = "\0"


def _byte_characters() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes every byte: itself if visible, else one from 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts as the tokenizer in ``path`` does without adding special tokens, with ``end_id`` behind each one.

    Ids are little-endian unsigned 32-bit numbers. A null text is an empty one. A special token's own string inside a text
    becomes that token, as the library has it. Only characters newer than one of the libraries' Unicode tables may differ.
    """

    def __init__(self, path: str, end_id: int = 2):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        spec = json.loads(self.library.to_str())
        suffix = spec["model"]["end_of_word_suffix"]
        byte = _byte_characters()

        def raw(token: str) -> bytes:
            ended = bool(suffix) and token.endswith(suffix)
            return bytes(byte[c] for c in token.removesuffix(suffix if ended else "")) + END.encode() * ended

        self.between = None
        pieces = SPACED_PIECES
        if suffix:
            # The same for any text: every kind of word but those of letters.
            split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self.between = regex.compile(split.replace(r"[\p{L}]+|", "") + r"|[^\S ]")
            pieces = rf"[^\s{END}]+{END}"
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = Encoding(os.path.basename(path), pat_str=pieces, mergeable_ranks=ranks, special_tokens={})
        self.odd = [*special, *([END] if suffix else [])]
        self.end = end_id.to_bytes(4, "little")

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(s in text for s in self.odd):
            ids = np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        else:
            if self.between:
                text = self._marked(text)
            ids = np.array(self.fast.encode_ordinary(text), dtype="<u4")
        return ids.tobytes() + self.end

    def _marked(self, text: str) -> str:
        """``text`` in lower case with the mark behind every word; a mark without a word before it means nothing."""
        # The library lowers letters one by one, while Python has another small sigma at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        plain = text.isascii() or all(c.isascii() or c.isalpha() for c in set(text))
        text = (ASCII_BETWEEN if plain else self.between).sub(rf"{END}\g<0>{END}", text)
        for space in ASCII_SPACE:
            text = text.replace(space, END + space)
        return text + END


_encoders: dict[tuple, TextEncoder] = {}


def encoder(path: str, end_id: int = 2) -> TextEncoder:
    """The worker's encoder for a tokenizer file, built once."""
    key = (path, end_id)
    if key not in _encoders:
        _encoders[key] = TextEncoder(path, end_id)
    return _encoders[key]


def ids_crc32(ids: bytes | memoryview) -> int:
    return zlib.crc32(ids)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("set TOKENIZER_DIR or pass the folder of the tokenizer files")
    return os.path.join(folder, name)
