"""SentencePiece encoding and decoding, and sampled segmentations without replacement.

The pieces of a vocabulary make a lattice over every word of a text. Each segmentation has a
probability, the product of its pieces' weights over the lattice's total. Sampling adds Gumbel
noise to the log-probabilities and takes the k largest: k distinct segmentations, drawn without
replacement. The noise is never drawn for all of them. A search over the lattice draws the
largest value of a whole set of segmentations at once, opens the set with the best value, and
splits the rest of it by where segmentations first leave the one found (as A* does, with the
perturbed values as exact bounds).
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.llm.text import BASE, HashArray, Words, chunks, mix

SPACE_MARK = 0x2581
# Samples for each text, and how sharply they keep to likely segmentations.
SAMPLES, SHARPNESS = 2, 1.0
# Longest piece followed through the lattice, in characters.
LONGEST = 16


def processor(model: bytes):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode(text: Column, model_file: str) -> Column:
    """The library's own ids of each text; a null text has none."""
    shared = SparkContext.getOrCreate().broadcast(Path(model_file).read_bytes())

    def ids(texts: pa.Array) -> pa.Array:
        found = processor(shared.value).encode([t or "" for t in texts.to_pylist()], num_threads=1)
        return pa.array(found, pa.list_(pa.int32()))

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of each list of ids; null ids make an empty text."""
    shared = SparkContext.getOrCreate().broadcast(Path(model_file).read_bytes())

    def text(lists: pa.Array) -> pa.Array:
        return pa.array(processor(shared.value).decode([i or [] for i in lists.to_pylist()]),
                        pa.string())

    return F.arrow_udf(text, "string")(ids)


@dataclass
class Lattice:
    """The pieces that can stand at each character of the distinct words, longest first.

    ``begin`` tells where a character's pieces start among all of them. Each has the character it
    starts at, its length, its chance there and that chance's logarithm; piece 0 stands for a
    character without a piece. ``left`` counts the characters to the word's end.
    """

    left: np.ndarray
    code: np.ndarray
    begin: np.ndarray
    start: np.ndarray
    size: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    gain: np.ndarray


@dataclass
class Pieces:
    """The vocabulary as a table of piece prefixes, with the weight of each whole piece; and
    whether line breaks are always pieces of their own."""

    prefixes: HashArray
    weight: np.ndarray
    byte_ids: np.ndarray
    lines: bool

    @classmethod
    def of(cls, model: bytes, sharpness: float = SHARPNESS) -> Pieces:
        """Weights follow the rank of pieces, as word frequencies do (a merge vocabulary has no
        probabilities of its own)."""
        source = processor(model)
        size = source.get_piece_size()
        rank = np.minimum(-np.array([source.get_score(i) for i in range(size)]), size)
        weight = (1 / (rank + 10)) ** sharpness
        known: dict[int, int] = {}
        byte_ids, lines = np.zeros(256, np.int64), True
        for i in range(size):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
            elif not (source.is_control(i) or source.is_unknown(i)
                      or "\u2581" in piece.lstrip("\u2581")):
                key, lines = 0, lines and ("\n" not in piece or len(piece) == 1)
                for k, letter in enumerate(piece, 1):
                    key = (key * BASE + ord(letter) + 1) % (1 << 64)
                    known[key] = i if k == len(piece) else known.get(key, -1)
        return cls(HashArray.of(np.array(list(known), np.uint64), np.array(list(known.values()))),
                   weight / weight.sum(), byte_ids, lines)


def lattice(pieces: Pieces, code: np.ndarray, left: np.ndarray) -> Lattice:
    """The lattice of concatenated words; ``left`` counts characters to each word's end."""
    count = len(code)
    at, key = np.arange(count), np.zeros(count, np.uint64)
    above = np.zeros(count, np.int64)
    parts: list[tuple[np.ndarray, ...]] = []
    for m in range(LONGEST):
        inside = left[at] > m
        at, key = at[inside], key[inside]
        key = key * np.uint64(BASE) + code[at + m] + np.uint64(1)
        found, there = pieces.prefixes.get(key)
        piece = np.where(there, found, -1).astype(np.int32)
        # Every character can stand alone, if need be as its bytes.
        whole = np.flatnonzero(piece >= 0) if m else at
        weight = np.where(piece[whole] >= 0, pieces.weight[piece[whole]], pieces.weight.min())
        parts.append((at[whole], np.full(len(whole), m + 1), np.maximum(piece[whole], 0), weight,
                      above[at[whole]]))
        above[at[whole]] += 1
        at, key = at[there], key[there]
    start, size, piece, weight, rank = (np.concatenate(x) for x in zip(*parts))
    begin = np.r_[0, np.cumsum(above)]
    place = begin[start + 1] - 1 - rank
    # From the last character of every word to the first: pieces of equal distance are neighbours.
    distance = np.empty(len(place), np.int64)
    distance[place] = left[start]
    longest = int(left.max(initial=0))
    order = np.argsort(distance.astype(np.uint16) if longest < 1 << 16 else distance, kind="stable")
    slot = np.empty(len(place), np.int64)
    slot[order] = np.arange(len(place))
    slot = slot[place]
    origin, follow, share = np.empty_like(slot), np.empty_like(slot), np.empty(len(slot))
    origin[slot], share[slot] = start, weight
    follow[slot] = np.where(size == left[start], count, start + size)
    heads = np.flatnonzero(np.r_[True, origin[1:] != origin[:-1]][:len(origin)])
    node_ends = np.cumsum(np.bincount(left, minlength=longest + 1)).tolist()
    ends = np.append(heads, len(origin))[node_ends].tolist()
    total = np.ones(count + 1)
    for r in range(1, longest + 1):
        a, b = ends[r - 1], ends[r]
        if a == b:
            continue
        first = heads[node_ends[r - 1]:node_ends[r]]
        own = share[a:b]
        own *= total[follow[a:b]]
        total[origin[first]] = np.add.reduceat(own, first - a)
        own /= total[origin[a:b]]
        if r % LONGEST == 0:
            # Only ratios of the totals that pieces can reach matter; long words would underflow.
            near = origin[first][:, None] + np.arange(LONGEST)
            total[near] = total[near] / total[origin[first], None]
    columns = [np.empty(len(place), kind) for kind in (np.int64, np.int64, np.int32, np.float64)]
    for column, values in zip(columns, (start, size, piece, share[slot])):
        column[place] = values
    return Lattice(left, code, begin, *columns, np.log(np.maximum(columns[3], 1e-300)))


@dataclass
class Steps:
    """The pieces of one sample of every text: text, word and step within the word, piece in the
    lattice, log-probability of the pieces before, lengths closed at the step, and the best
    perturbed value among segmentations that leave the sample there."""

    row: np.ndarray
    word: np.ndarray
    step: np.ndarray
    edge: np.ndarray
    before: np.ndarray
    closed: np.ndarray
    best: np.ndarray


def uniform(seed: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the seed and counter alone."""
    x = mix(seed + np.asarray(counter).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def open_pieces(found: Lattice, at: np.ndarray, closed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces at each character, and their chances; 0 for the lengths that are closed."""
    edge = found.begin[at][:, None] + np.arange(LONGEST)
    there = edge < found.begin[at + 1][:, None]
    edge = np.minimum(edge, len(found.size) - 1)
    there &= closed[:, None] >> (found.size[edge] - 1) & 1 == 0
    return edge, found.chance[edge] * there


def walk(found: Lattice, seed: np.ndarray, word: np.ndarray, step: np.ndarray, at: np.ndarray,
         closed: np.ndarray, turn: int) -> list[np.ndarray]:
    """Random pieces from each start to the end of its word, as (word, step, piece); every word
    has a seed."""
    taken: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
    partly = np.flatnonzero(closed)
    while len(at):
        drawn = uniform(seed[word], step * 4096 + turn)
        edge, last = found.begin[at], found.begin[at + 1] - 1
        rest, late = drawn - found.chance[edge], np.flatnonzero(edge < last)
        late = late[rest[late] >= 0]
        while len(late):
            edge[late] += 1
            rest[late] -= found.chance[edge[late]]
            late = late[(rest[late] >= 0) & (edge[late] < last[late])]
        if len(partly):
            choice, chance = open_pieces(found, at[partly], closed[partly])
            chance = np.cumsum(chance, axis=1)
            limit = drawn[partly] * chance[:, -1] * (1 - 1e-12)
            edge[partly] = choice[np.arange(len(partly)), (chance > limit[:, None]).argmax(1)]
            partly = partly[:0]
        taken.append([word, step, edge])
        size = found.size[edge]
        on = np.flatnonzero(found.left[at] > size)
        word, step, at = word[on], step[on] + 1, at[on] + size[on]
    return [np.concatenate(x) for x in zip(*taken)]


def truncated(mass: np.ndarray, limit: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """The largest Gumbel value of a set of log-probability ``mass``, given that it is under
    ``limit``."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(mass > -700, -np.log(np.exp(-limit) - np.log(drawn) * np.exp(
            -np.maximum(mass, -700))), -np.inf)


def leaving(before: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Log-probability of the segmentations that leave a sample at each step, where pieces of
    chance ``rest`` are open."""
    return np.where(rest > 1e-12, before + np.log(np.maximum(rest, 1e-300)), -np.inf)


def sample(found: Lattice, seed: np.ndarray, row: np.ndarray, start: np.ndarray,
           count: int) -> tuple[list[Steps], np.ndarray]:
    """Up to ``count`` distinct samples of each text, and the perturbed values of one more.

    ``row`` and ``start`` give each word's text and its first character in the lattice. A text
    without further segmentations has the value minus infinity and no steps there.
    """
    texts, words = len(seed), np.arange(len(row))
    # What is drawn depends on a word's place in its text.
    own_seed = mix(seed[row] + (words - np.searchsorted(row, np.arange(texts))[row]).astype(np.uint64))
    values = np.full((count + 1, texts), -np.inf)
    values[0] = -np.log(-np.log(uniform(seed, 1)))
    # Where the next sample of each text leaves which earlier one.
    parent = np.full(texts, -1)
    leave = np.zeros(texts, np.int64)
    samples: list[Steps] = []
    for turn in range(count):
        live = values[turn] > -np.inf
        kept: list[list[np.ndarray]] = []
        from_word, from_step = np.full(texts, -1), np.zeros(texts, np.int64)
        begin, closed = start.copy(), np.zeros(len(row), np.int64)
        for i, old in enumerate(samples):
            own = np.flatnonzero(live & (parent == i))
            at = leave[own]
            from_word[own], from_step[own] = old.word[at], old.step[at]
            begin[old.word[at]], closed[old.word[at]] = found.start[old.edge[at]], old.closed[at]
            ahead = np.zeros(texts, np.int64)
            ahead[own] = at
            same = np.flatnonzero(np.arange(len(old.row)) < ahead[old.row])
            kept.append([x[same] for x in (old.word, old.step, old.edge)])
        new = np.flatnonzero(live[row] & (words >= from_word[row]))
        onset = np.where(words == from_word[row], from_step[row], 0)
        fresh = walk(found, own_seed, new, onset[new], begin[new], closed[new], turn)
        word, step, edge = (np.concatenate(x) for x in zip(fresh, *kept))
        # Every word has its steps from 0 on, so each has a known place.
        size = np.bincount(word, minlength=len(row))
        place = (np.cumsum(size) - size)[word] + step
        columns = [np.empty_like(x) for x in (word, step, edge)]
        for column, own in zip(columns, (word, step, edge)):
            column[place] = own
        word, step, edge = columns
        own_row, gain = row[word], found.gain[edge]
        total = np.cumsum(gain) - gain
        edges = np.searchsorted(own_row, np.arange(texts))
        before = total - (total[np.minimum(edges, max(0, len(total) - 1))][own_row]
                          if len(total) else 0)
        steps = Steps(own_row, word, step, edge, before, 1 << (found.size[edge] - 1),
                      np.full(len(edge), -np.inf))
        from_here = from_word[own_row]
        after = np.flatnonzero((word > from_here) | (word == from_here) & (step > from_step[own_row]))
        steps.best[after] = truncated(
            leaving(before[after], 1 - found.chance[edge[after]]), values[turn][own_row[after]],
            uniform(own_seed[word[after]], step[after] * 4096 + turn + 1000))
        branch = np.flatnonzero((word == from_here) & (step == from_step[own_row]))
        for i, old in enumerate(samples):
            mine = branch[parent[own_row[branch]] == i]
            at = leave[own_row[mine]]
            old.closed[at] |= steps.closed[mine]
            rest = open_pieces(found, found.start[old.edge[at]], old.closed[at])[1].sum(1)
            old.best[at] = truncated(
                leaving(old.before[at], rest), values[turn][own_row[mine]],
                uniform(own_seed[old.word[at]], old.step[at] * 4096 + turn + 2000))
        samples.append(steps)
        for i, old in enumerate(samples):
            if not len(old.row):
                continue
            begins = np.flatnonzero(np.r_[True, old.row[1:] != old.row[:-1]])
            top = np.maximum.reduceat(old.best, begins)
            texts_here = old.row[begins]
            better = top > values[turn + 1][texts_here]
            at_top = np.flatnonzero(old.best == np.repeat(top, np.diff(np.r_[begins, len(old.row)])))
            place = np.zeros(texts, np.int64)
            place[old.row[at_top]] = at_top
            values[turn + 1][texts_here[better]] = top[better]
            parent[texts_here[better]] = i
            leave[texts_here[better]] = place[texts_here[better]]
    return samples, values


def ids_of(pieces: Pieces, found: Lattice, steps: Steps) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a sample's pieces and the text of each; lone characters become bytes."""
    ids = found.piece[steps.edge]
    missing = np.flatnonzero(ids == 0)
    if not len(missing):
        return ids, steps.row
    raw = [chr(c).encode() for c in found.code[found.start[steps.edge[missing]]].tolist()]
    repeat = np.ones(len(ids), np.int64)
    repeat[missing] = [len(b) for b in raw]
    out = np.repeat(ids, repeat)
    out[np.repeat(ids == 0, repeat)] = pieces.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return out, np.repeat(steps.row, repeat)


SAMPLE = pa.struct([("sample", pa.int32()), ("ids", pa.list_(pa.int32())),
                    ("log_probability", pa.float64()), ("inclusion", pa.float64())])
SAMPLED = ("array<struct<sample: int, ids: array<int>, log_probability: double, "
           "inclusion: double>>")


def text_lattice(pieces: Pieces, data: np.ndarray,
                 offsets: np.ndarray) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """The lattice of the distinct words of texts; each word's text, and where it begins there."""
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    # The library reads every text with a space in front.
    code = np.insert(np.where(code == 0x20, SPACE_MARK, code), chars[:-1], SPACE_MARK)
    begin = chars + np.arange(len(chars))
    # Words begin with all the spaces before them, as pieces may hold several.
    cut = code == SPACE_MARK
    cut[1:] &= ~cut[:-1]
    if pieces.lines:
        cut |= code == 0x0A
        cut[1:] |= code[:-1] == 0x0A
    cut[begin[:-1]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(code))
    first = np.searchsorted(starts, begin)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = Words(code, starts, ends, row, first).hashes()
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    size = (ends - starts)[one]
    place = np.cumsum(size) - size
    own = np.arange(size.sum()) - np.repeat(place, size)
    found = lattice(pieces, code[np.repeat(starts[one], size) + own].astype(np.uint64),
                    np.repeat(size, size) - own)
    return found, row, place[which]


def sample_texts(pieces: Pieces, data: np.ndarray, offsets: np.ndarray, seed: np.ndarray,
                 count: int) -> pa.Array:
    """Samples of each text, largest perturbed value first."""
    found, row, start = text_lattice(pieces, data, offsets)
    samples, values = sample(found, seed, row, start, count)
    texts = len(seed)
    drawn = [ids_of(pieces, found, steps) for steps in samples]
    size = np.stack([np.bincount(owner, minlength=texts) for _, owner in drawn], axis=1)
    ends = np.cumsum(size).reshape(size.shape)
    ids = np.empty(size.sum(), np.int32)
    logp = np.empty(size.shape)
    for turn, (own, owner) in enumerate(drawn):
        before = np.cumsum(size[:, turn]) - size[:, turn]
        ids[np.arange(len(own)) + (ends[:, turn] - size[:, turn] - before)[owner]] = own
        steps = samples[turn]
        logp[:, turn] = np.bincount(steps.row, found.gain[steps.edge], texts)
    with np.errstate(over="ignore", invalid="ignore"):
        inclusion = -np.expm1(-np.exp(np.minimum(logp - values[count][:, None], 700)))
    there = values[:count].T > -np.inf
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends[there]], pa.int32()), pa.array(ids))
    turns = np.broadcast_to(np.arange(count, dtype=np.int32), size.shape)
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(there.sum(1))], pa.int32()), pa.StructArray.from_arrays(
            [pa.array(turns[there]), lists, pa.array(logp[there]), pa.array(inclusion[there])],
            fields=list(SAMPLE)))


def sampled_segmentations(text: Column, key: Column, model_file: str,
                          count: int = SAMPLES) -> Column:
    """Up to ``count`` distinct random segmentations of each text, without replacement.

    Each has its ids, its log-probability, and the inclusion score by which to weigh it: the
    chance of being among the samples, given the value of the first one left out. Samples depend
    on ``key`` and the text alone. An empty or null text is one space, as the library reads it, and
    has a single segmentation.
    """
    shared = SparkContext.getOrCreate().broadcast(Pieces.of(Path(model_file).read_bytes()))

    def sampled(texts: pa.Array, keys: pa.Array) -> pa.Array:
        seeds = mix(keys.to_numpy(zero_copy_only=False).astype(np.int64).astype(np.uint64))
        parts = [pa.array([], pa.list_(SAMPLE))]
        for start, data, offsets in chunks(texts):
            parts.append(sample_texts(shared.value, data, offsets,
                                      seeds[start:start + len(offsets) - 1], count))
        return pa.concat_arrays(parts)

    return F.arrow_udf(sampled, SAMPLED)(text, F.xxhash64(key))
