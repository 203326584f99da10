"""Token ids of texts by a public tokenizer file.

Splitting a text where the tokenizer itself always splits lets equal pieces
share one call of the tokenizers library: a corpus repeats most of its words.
"""

from __future__ import annotations

import os
import re
from itertools import islice

import numpy as np

#: Letters and numbers among the first 256 code points, in lower case.
_LETTERS = "a-zªµºß-öø-ÿ"
_NUMBERS = "0-9²³¹¼½¾"
#: White space to the tokenizer; Python's \s holds U+001C to U+001F as well.
_SPACES = r"\x09-\x0D\x20\x85\xA0"
#: Where word_bpe_49k.json splits a text, which it lower-cases first: contractions, runs of letters,
#: single numbers, runs of other signs.
WORD_PIECES = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
)
#: Pieces a worker keeps ids of, about 150 MB; beyond it gives up the older half.
CACHED_PIECES = 600_000


def word_tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Texts to little-endian ids of ``dtype``, equal to encoding each whole text.

    Texts are split at ``pieces`` only if each of their characters is below
    U+0100 and they spell no special token; others go to the library whole.
    """

    _shared: dict[tuple, Encoder] = {}

    def __init__(self, definition: str, pieces: re.Pattern | None = WORD_PIECES) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self._library.get_vocab_size() <= 1 << 16 else "<u4")
        self._pieces = pieces
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, definition: str) -> Encoder:
        """One encoder for each Python worker, so that its tasks share the known pieces."""
        key = (len(definition), hash(definition))
        if key not in cls._shared:
            cls._shared = {key: cls(definition)}
        return cls._shared[key]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.dtype).tobytes() for e in found]

    def _of_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, from one call: the library splits at the spaces between them."""
        found = self._library.encode(" ".join(pieces), add_special_tokens=False)
        of_piece = np.array(found.word_ids, dtype=np.int64)
        ends = (np.flatnonzero(np.diff(of_piece, append=-1)) + 1) * self.dtype.itemsize
        ids, ends = np.array(found.ids, dtype=self.dtype).tobytes(), ends.tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Keep the ids of all these pieces."""
        new = pieces - self._known.keys()
        if len(self._known) + len(new) > CACHED_PIECES:
            self._known = dict(islice(self._known.items(), len(self._known) // 2, None))
            new = pieces - self._known.keys()
        ordered = list(new)
        self._known.update(zip(ordered, self._of_pieces(ordered), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes."""
        if self._pieces is None:
            return self._whole(texts)
        out: list[bytes | None] = [None] * len(texts)
        split: dict[int, list[str]] = {}
        for at, text in enumerate(texts):
            if _below_256(text) and not any(s in text for s in self._special):
                split[at] = self._pieces.findall(text.lower())
        self._learn(set().union(*split.values()))
        ids = self._known.__getitem__
        for at, pieces in split.items():
            out[at] = b"".join(map(ids, pieces))
        rest = [at for at, ids_of in enumerate(out) if ids_of is None]
        for at, ids_of in zip(rest, self._whole([texts[at] for at in rest]), strict=True):
            out[at] = ids_of
        return out


def _below_256(text: str) -> bool:
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True
