"""Token ids of whole texts, encoded piece by piece with each piece's ids remembered."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space before a word belongs to its piece. No token of the vocabularies used here reaches
#: across the border before a run of white space, so texts can be cut there. The four separators
#: U+001C to U+001F are white space to Python but not to the tokenizers. A mark such as a full stop
#: after a letter or digit starts a piece too, so that a word is the same piece with and without it. The
#: first alternative only finds common words sooner. The lower case of İ ends in an accent, which joins
#: a mark that follows.
SPACE, WORD = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
MARKS = r".,!?:;#$%&*()"
PIECES = re.compile(rf" ?[a-zA-Z]++(?=[ \n{MARKS}])|{SPACE}*+(?:[^\W_İ]++(?![^\s{MARKS}]|[\x1c-\x1f])|{WORD}+)|{SPACE}+")
BORDER = re.compile(f"(?<={WORD}){SPACE}")
#: A word of Latin letters, each with one letter as its lower case (so without İ), and the marks after it.
LATIN = rf"^(?P<root>[a-zA-ZÀ-ÖØ-öø-įı-ɏ]+)(?P<marks>[{MARKS}]*)$"

#: Bytes that a remembered piece takes beside its characters and ids.
ENTRY = 180


def balanced(texts: list[str | None], size: int) -> Iterator[list[tuple[int, str]]]:
    """Batches of about `size` characters of (number of the text, part of it), in order.

    Texts longer than `size` are split before white space.
    """
    batch, room = [], size
    for i, text in enumerate(texts):
        at, text = 0, text or ""
        while at < len(text):
            border = BORDER.search(text, at + room) if len(text) - at > size else None
            end = border.start() if border else len(text)
            batch.append((i, text[at:end]))
            room, at = room - (end - at), end
            if room <= 0:
                yield batch
                batch, room = [], size
    if batch:
        yield batch


class PieceMemory:
    """Encodes texts by pieces and remembers pieces, up to about `most` bytes of them.

    `encode_pieces` gives the ids of each piece as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], most: int = 1 << 27, batch: int = 1 << 16):
        self.encode_pieces, self.most, self.batch = encode_pieces, most, batch
        self.known: dict[str, bytes] = {}
        self.size = 0

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """The pieces known by now, all those given included."""
        if self.size > self.most:
            self.known.clear()
            self.size = 0
        new = list(pieces.difference(self.known))
        encoded = self.encode_pieces(new)
        self.known.update(zip(new, encoded))
        self.size += ENTRY * len(new) + sum(map(len, new)) + sum(map(len, encoded))
        return self.known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null has none."""
        out = [b""] * len(texts)
        for batch in balanced(texts, self.batch):
            pieces = [PIECES.findall(part) for _, part in batch]
            known = self.learn(set().union(*pieces))
            for (i, _), found in zip(batch, pieces):
                ids = b"".join(map(known.__getitem__, found))
                out[i] = out[i] + ids if out[i] else ids
        return out


class WordMemory(PieceMemory):
    """For a vocabulary that drops white space and case and spells a word alike anywhere.

    Its pieces are words. To the model, Latin letters are one word and the marks after them another, so
    both are remembered for themselves, letters A-Z in lower case. Arrow cuts a batch into words and
    numbers the distinct ones, so that Python looks up each once a batch; their ids are then put
    together in the order of the text.
    """

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out = [b""] * len(texts)
        for batch in balanced(texts, self.batch):
            words = pc.ascii_split_whitespace(pa.array([part for _, part in batch], pa.string()))
            numbered = words.flatten().dictionary_encode()
            cut = pc.extract_regex(numbered.dictionary, LATIN)
            roots = pc.coalesce(pc.ascii_lower(pc.struct_field(cut, "root")), numbered.dictionary).dictionary_encode()
            marks = pc.fill_null(pc.struct_field(cut, "marks"), "").dictionary_encode()
            distinct = [*roots.dictionary.to_numpy(zero_copy_only=False), *marks.dictionary.to_numpy(zero_copy_only=False)]
            ids = list(map(self.learn(set(distinct)).__getitem__, distinct))
            pieces = np.stack((roots.indices.to_numpy(), marks.indices.to_numpy() + np.int32(len(roots.dictionary))), axis=1)
            spelled, ends = gathered(np.frombuffer(b"".join(ids), "<u4"), sizes_of(ids), pieces.ravel())
            joined, ends = gathered(spelled, np.diff(ends[::2]), numbered.indices.to_numpy())
            joined, cuts = joined.tobytes(), (4 * ends[words.offsets.to_numpy()].astype(np.int64)).tolist()
            for (i, _), a, b in zip(batch, cuts, cuts[1:]):
                out[i] = out[i] + joined[a:b] if out[i] else joined[a:b]
        return out


def sizes_of(ids: list[bytes]) -> np.ndarray:
    """How many ids each entry holds."""
    return np.fromiter(map(len, ids), np.int32, len(ids)) >> 2


def gathered(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of entries `which`, in that order, and where each begins; `ids` holds entries of `sizes` ids side by side."""
    starts = np.cumsum(sizes, dtype=np.int32) - sizes
    sizes = sizes[which]
    ends = np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))
    return ids[np.repeat(starts[which] - ends[:-1], sizes) + np.arange(ends[-1], dtype=np.int32)], ends


@functools.cache
def library_memory(path: str) -> PieceMemory:
    """One encoder per Python worker and vocabulary file of the tokenizers library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model

    def encode_any(pieces: list[str]) -> list[bytes]:
        found = []
        for i in range(0, len(pieces), 50_000):
            batch = tokenizer.encode_batch_fast(pieces[i : i + 50_000], add_special_tokens=False)
            found += [array("I", x.ids).tobytes() for x in batch]
        return found

    class Letters(dict):
        """How the model spells the lower case of a letter, by code point."""

        def __missing__(self, point: int) -> str:
            [(self[point], _)] = tokenizer.pre_tokenizer.pre_tokenize_str(chr(point).lower())
            return self[point]

    letters, latin = Letters(), re.compile(LATIN)

    def encode_words(pieces: list[str]) -> list[bytes]:
        """The model spells Latin letters by itself, without the patterns that find words."""
        out, others = [], []
        for piece in pieces:
            if not (piece.isascii() and piece.isalpha()):
                if not latin.match(piece):
                    others.append(len(out))
                    out.append(b"")
                    continue
                piece = piece.translate(letters)
            out.append(array("I", [token.id for token in model.tokenize(piece)]).tobytes())
        for i, ids in zip(others, encode_any([pieces[i] for i in others])):
            out[i] = ids
        return out

    drops_case_and_space = encode_any(["\n Words"]) == encode_any(["words"])
    return WordMemory(encode_words, most=3 << 26, batch=1 << 23) if drops_case_and_space else PieceMemory(encode_any)


def id_type(path: str) -> type:
    """The narrowest type that holds the ids of a vocabulary file."""
    return np.uint16 if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else np.uint32
