"""SentencePiece BPE encoding by backtracking, and decoding.

A text is the BPE encoding of itself exactly if every two neighbouring pieces would also come
out of merging those two alone. So a word is encoded from left to right with the longest piece
that agrees with the piece before it; a bit field marks positions from which no way led on.
Pieces hold spaces only in front, so words are encoded one by one and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from impressionist.llm.texts import WordCache, built_once, per_document, sha256_hex, with_columns

SPACE = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def read_pieces(model: bytes) -> list[tuple[str, float, bool]]:
    """(piece, score, usable in merges) by id, from the content of a model file.

    Only BPE models with byte fallback, a space put before the text and no other normalisation
    are read; any other raises ValueError.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto()
    spec.ParseFromString(model)
    norm, trained = spec.normalizer_spec, spec.trainer_spec
    pieces = [(p.piece, p.score, p.type == 1) for p in spec.pieces]
    if (
        trained.model_type != 2
        or not trained.byte_fallback
        or norm.precompiled_charsmap
        or norm.remove_extra_whitespaces
        or not norm.add_dummy_prefix
        or trained.treat_whitespace_as_suffix
        or any(SPACE in p.lstrip(SPACE) for p, _, normal in pieces if normal)
    ):
        raise ValueError("not a plain byte-fallback BPE model whose pieces start with their spaces")
    return pieces


class Codec:
    """Encodes and decodes with the pieces of one model."""

    def __init__(self, pieces: list[tuple[str, float, bool]]):
        import ahocorasick

        self.pieces = [p for p, _, _ in pieces]
        self.bytes = {int(m[1], 16): i for i, p in enumerate(self.pieces) if (m := BYTE_PIECE.fullmatch(p))}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.ids = {p: i for i, (p, _, normal) in enumerate(pieces) if normal}
        self.alphabet = set("".join(self.ids))
        self.space = self.ids[SPACE]
        self.names = [str(i) for i in range(len(pieces))]
        self.sizes = [len(p) for p in self.pieces]
        self.reach = max(self.sizes)
        # Merges happen in order of falling score, so the place in that order serves as time.
        ordered = sorted(self.ids.values(), key=lambda i: (-pieces[i][1], i))
        self.time = {i: t for t, i in enumerate(ordered)}
        self.halves = {}
        self.matcher = ahocorasick.Automaton()
        self.spaces = sorted(
            ((len(p), i) for p, i in self.ids.items() if set(p) == {SPACE}), reverse=True
        )
        usable = []
        for piece, i in self.ids.items():
            if len(piece) > 1 and set(piece) != {SPACE}:
                halves = self._last_merge(piece)
                if halves is None:
                    continue  # merging its characters never gives this piece
                self.halves[i] = halves
            if len(piece) == 1 or i in self.halves:
                usable.append(piece)
                self.matcher.add_word(piece, i)
        self.matcher.make_automaton()
        # For each beginning of a piece the longest piece within it, and for each piece the next
        # shorter one.
        self.longest, self.shorter = {}, {}
        for piece in sorted(usable, key=len):
            best = None
            for k in range(1, len(piece)):
                best = self.longest.setdefault(piece[:k], best)
            self.shorter[self.ids[piece]] = best
            self.longest[piece] = self.ids[piece]
        for start in sorted(self.longest, key=len):
            if self.longest[start] is None or start not in self.ids:
                self.longest[start] = self.longest.get(start[:-1]) if len(start) > 1 else None
            elif self.ids[start] not in self.shorter:
                self.longest[start] = self.longest.get(start[:-1])
        self.surfaces = [
            None if i in self.byte_of else p.replace(SPACE, " ") for i, p in enumerate(self.pieces)
        ]
        self.agrees = {}
        runs = "".join(f"[{re.escape(c)}]+|" for c in self._joined_characters())
        self.split = re.compile(f"{SPACE}*(?:{runs}[^{SPACE}])|{SPACE}+", re.DOTALL).findall
        self.lists = WordCache(self.encode_word)
        self.runs = WordCache(self._run)
        self.words = WordCache(self._word)

    def _joined_characters(self) -> list[str]:
        """Sets of characters that occur side by side in pieces; no piece spans two sets."""
        sets = {}
        for piece in self.ids:
            text = piece.lstrip(SPACE)
            if len(text) > 1:
                joined = set(text).union(*(sets.get(c, ()) for c in text))
                sets.update(dict.fromkeys(joined, joined))
        return ["".join(sorted(x)) for x in {id(x): x for x in sets.values()}.values()]

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        parts = list(piece)
        while len(parts) > 2:
            times = [self.time.get(self.ids.get(a + b), 1 << 60) for a, b in zip(parts, parts[1:])]
            k = times.index(min(times))
            if times[k] == 1 << 60:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        left, right = self.ids.get(parts[0]), self.ids.get(parts[1])
        return None if left is None or right is None else (left, right)

    def _edge(self, piece: int, side: int) -> list[tuple[int, int]]:
        """The pieces that once touched one side (0 left, 1 right), with the time each was merged on."""
        chain, until = [], 1 << 60
        while True:
            chain.append((piece, until))
            if piece not in self.halves:
                return chain[::-1]
            until, piece = self.time[piece], self.halves[piece][side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces gives these two pieces again."""
        known = self.agrees.get((left, right))
        if known is None:
            if len(self.agrees) > 200_000:
                self.agrees.clear()
            known = self.agrees[left, right] = self._merge_again(left, right)
        return known

    def _merge_again(self, left: int, right: int) -> bool:
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            both = self.ids.get(self.pieces[x] + self.pieces[y])
            if both is not None:
                # At equal times the merge further left goes first.
                at = self.time[both]
                if at < x_until and at <= y_until:
                    return False
            if x_until == y_until == 1 << 60:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _known(self, text: str) -> list[int]:
        """Encode text whose characters are all in the vocabulary, with at most one space in front."""
        whole = self.ids.get(text)
        if whole is not None and (len(text) == 1 or whole in self.halves):
            return [whole]
        failed, out, at, end = 0, [], 0, len(text)
        prefix, longest, shorter, sizes = self.matcher.longest_prefix, self.longest, self.shorter, self.sizes
        piece = longest[text[: prefix(text)]]
        while True:
            while piece is not None:
                after = at + sizes[piece]
                if not failed >> after & 1 and (not out or self.compatible(out[-1], piece)):
                    break
                piece = shorter[piece]
            if piece is None:  # no way on from here: shorten the piece before
                failed |= 1 << at
                piece = out.pop()
                at -= sizes[piece]
                piece = shorter[piece]
                continue
            out.append(piece)
            at = after
            if at == end:
                return out
            rest = text[at : at + self.reach]
            piece = longest[rest[: prefix(rest)]]

    def encode_word(self, word: str) -> list[int]:
        """Encode one run of characters that pieces may join, with the spaces before it."""
        text = word.lstrip(SPACE)
        spaces = len(word) - len(text)
        if text and text[0] not in self.alphabet:
            ids = [self.bytes[b] for b in text.encode("utf-8")]
        elif text:
            ids = self._known(SPACE + text if spaces else text)
            spaces -= bool(spaces)
            if spaces and ids[0] == self.space:
                ids, spaces = ids[1:], spaces + 1  # it joined no letter, so it joins other spaces
        else:
            ids = []
        if not spaces:
            return ids
        runs = []
        for size, piece in self.spaces:
            runs += [piece] * (spaces // size)
            spaces %= size
        return runs + ids

    def _run(self, word: str) -> tuple[str, str]:
        ids = self.encode_word(word)
        return ",".join([self.names[i] for i in ids]), self._surface(ids)

    def _word(self, word: str) -> tuple[str, str]:
        ids, surfaces = zip(*[self.runs[run] for run in self.split(SPACE + word)])
        return ",".join(ids), "".join(surfaces)

    def _surface(self, ids: list[int]) -> str:
        """The text of the pieces, with the space that encoding put in front."""
        parts = [self.surfaces[i] for i in ids]
        if None not in parts:
            return "".join(parts)
        out, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            out.append(self.surfaces[i])
        return "".join(out) + raw.decode("utf-8", "replace")

    def _split(self, text: str) -> list[str]:
        return self.split(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for word in self._split(text) for i in self.lists[word]]

    def decode(self, ids: list[int]) -> str:
        return self._surface(ids).removeprefix(" ")

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids as comma-joined text, and the text decoded from them."""
        if not text:
            return 0, "", ""
        words = text.split(" ")
        if "" in words or SPACE in text:  # runs of spaces may join
            found = [self.runs[run] for run in self._split(text)]
        else:
            found = [self.words[word] for word in words]
        ids, surfaces = zip(*found)
        ids = ",".join(ids)
        return ids.count(",") + 1, ids, "".join(surfaces).removeprefix(" ")


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with token_ids, their number n_tokens and decoded, the text decoded from them.

    Null texts count as empty. Columns that already have these names are replaced.
    """
    make_codec = _codec_maker(docs, model_file)

    def make_worker():
        codec = make_codec()

        def encode(text: str):
            ids = codec.encode(text)
            return ids, len(ids), codec.decode(ids)

        return encode

    columns = [("token_ids", T.ArrayType(T.IntegerType())), ("n_tokens", T.LongType()), ("decoded", T.StringType())]
    return with_columns(docs, columns, make_worker, text_col)


def token_digests(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the comma-joined ids and of the decoded text."""
    make_codec = _codec_maker(docs, model_file)

    def make_worker():
        codec = make_codec()

        def digest(text: str):
            n, ids, decoded = codec.digest(text)
            return n, sha256_hex(ids.encode()), sha256_hex(decoded.encode("utf-8"))

        return digest

    columns = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    return per_document(docs, columns, make_worker, id_col, text_col)


def _codec_maker(docs: DataFrame, model_file: str) -> Callable[[], Codec]:
    with open(model_file, "rb") as file:
        state = docs.sparkSession.sparkContext.broadcast({"from": read_pieces(file.read())})
    return lambda: built_once(state, Codec)
