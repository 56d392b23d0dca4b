"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import Forest, connected_components
from starloom.llm.language_model import mix
from starloom.llm.simhash import from_bits
from starloom.llm.text import ALNUM, as_bytes, blocks, chunks, free_names, hashes
from starloom.session import scratch_dir

#: Bits that lines to be compared may be apart: 900 by their length, within these limits. A changed word moves more bits
#: of a short line.
BITS_BY_LENGTH, LONG_BITS, SHORT_BITS = 900, 16, 34
#: Lines of 12 words or more meet by runs of three words, lines of up to 24 by their longest words.
RUN_WORDS, LONGEST_WORDS = 12, 24
#: How many runs of three words stand for a line.
RUNS = 8
#: Lines whose common words hold this share of the letters are often alike word by word; others hardly ever are.
MOSTLY_SHARED = 0.75
#: An odd number; a word's hash sums its bytes times the powers of it.
FACTOR = 0x9E3779B97F4A7C15
#: A UTF-8 character of a script that puts no spaces between words: Chinese, Japanese, Thai, Lao, Burmese, Khmer.
UNSPACED = re.compile(rb"[\xe3-\xe9]..|\xe0[\xb8-\xbb].|\xe1[\x80-\x82\x9e\x9f].|\xf0[\xa0-\xb3]..", re.S)


def normal(line: bytes) -> list[bytes]:
    """The line's words: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return line.translate(ALNUM).split()


def features(key: bytes) -> list[bytes]:
    """What a line's SimHash is made of: its words, or characters where a script has no spaces."""
    return (key if key.isascii() else UNSPACED.sub(rb" \g<0> ", key)).split()


def word_keys(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text whose words are parted by single spaces."""
    found = []
    for block in blocks(text):
        data = np.frombuffer(block.strip() + b" ", np.uint8)
        ends = np.flatnonzero(data == 32)
        sizes = np.diff(ends, prepend=-1)
        begin = ends + 1 - sizes
        powers = np.cumprod(np.full(sizes.max(), FACTOR, np.uint64))
        found.append(mix(np.add.reduceat(powers[np.arange(len(data)) - np.repeat(begin, sizes)] * data, begin)))
    return np.concatenate(found)


def simhashes(lines: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """SimHash of each line of ``sizes`` words (none of them empty), which single spaces part."""
    return simhashes_of(word_keys(b" ".join(lines)), sizes)


def simhashes_of(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of each line from the hashes of its words."""
    octets = keys.astype("<u8").view(np.uint8).reshape(-1, 8)
    # A byte for each bit, added 8 bytes at a time; a byte holds the sum of up to 255 words.
    flags = np.unpackbits(octets, axis=1, bitorder="little").view(np.uint64)
    parts = (sizes + 254) // 255
    first = np.cumsum(parts) - parts
    nth = np.arange(parts.sum()) - np.repeat(first, parts)
    starts = np.repeat(np.cumsum(sizes) - sizes, parts) + 255 * nth
    sums = np.add.reduceat(flags, starts, axis=0).view(np.uint8)
    counts = np.add.reduceat(sums, first, axis=0, dtype=np.int32)
    return from_bits(2 * counts > sizes[:, None])


def distinct_words(keys: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's words without repeats, in any order, and how many it has.

    36 bits of a hash tell the words of a line apart, beside 28 bits for the line.
    """
    line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    found = np.sort(line << np.uint64(36) | keys >> np.uint64(28))
    found = found[np.append(True, found[1:] != found[:-1])]
    return mix(found & np.uint64((1 << 36) - 1)), np.bincount((found >> np.uint64(36)).astype(np.int64), minlength=len(sizes))


def runs_of_three(keys: np.ndarray) -> np.ndarray:
    """Hash of each word with the two after it; the last two words have none."""
    return mix((keys[:-2] * np.uint64(3) + keys[1:-1]) * np.uint64(3) + keys[2:])


def lowest_runs(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of ``RUNS`` numbers for each line of three words or more: its lowest run of three words in as many orders.

    Each is equal for two lines as often as a run that one of them has is in both (MinHash).
    """
    ends = np.cumsum(sizes)
    runs = np.append(runs_of_three(keys), np.zeros(2, np.uint64))
    inside = np.ones(len(keys), bool)
    inside[ends - 1] = inside[ends - 2] = False
    runs, first = runs[inside], np.cumsum(sizes - 2) - (sizes - 2)
    orders = [np.uint64((FACTOR * (2 * k + 3)) % 2**64) for k in range(RUNS)]
    return np.stack([mix(np.minimum.reduceat(runs * x, first) + x) for x in orders], axis=1)


def longest_words(keys: np.ndarray, letters: np.ndarray, sizes: np.ndarray, unspaced: np.ndarray,
                  share: float) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of pairs of each line's longest words, or of a word that nearly is the line.

    Two lines have one of these in common if the words they share hold all but ``share`` of the letters of
    either, or all but one word: the two longest words they share come early in both. Equal lengths are
    ordered by hash. In an ``unspaced`` line, runs of three characters stand for words.
    """
    line, keys, letters = np.repeat(np.arange(len(sizes)), sizes), keys.copy(), letters.copy()
    if unspaced.any():
        left = np.cumsum(sizes)[line] - np.arange(len(line))
        at = np.flatnonzero(unspaced[line] & (left > 2))
        letters[unspaced[line]] = 0
        letters[at] = 1
        keys[at] = runs_of_three(keys)[at]
    order = np.lexsort((keys, -letters, line))
    keys, line, letters = keys[order], line[order], letters[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (line[1:] != line[:-1]))
    keys, line, letters = keys[new], line[new], letters[new]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    total, words = np.add.reduceat(letters, first)[line], np.diff(np.append(first, len(line)))[line]
    before, place = np.cumsum(letters) - letters, np.arange(len(line)) - first[line]
    before -= before[first][line]
    alone = np.flatnonzero((total - letters <= share * total) | (words <= 2))
    owners, found = [line[alone]], [mix(keys[alone])]
    for step in range(1, words.max()):
        a = np.flatnonzero(place + step < words)
        b = a + step
        a, b = (x[(place[b] <= 2) | (before[b] - letters[a] <= share * total[a])] for x in (a, b))
        owners.append(line[a])
        found.append(mix(keys[a] * np.uint64(3) + keys[b]))
    return np.concatenate(owners), np.concatenate(found)


def slots_of(lines: list[bytes], sizes: np.ndarray, unspaced: np.ndarray, share: float) -> tuple[np.ndarray, pa.ListArray]:
    """SimHash of each line's distinct words, and the slots in which it meets lines that may be alike: 32-bit numbers.

    Were repeats counted, the most frequent words of a language would bring all its long lines close together.
    The first ``RUNS`` slots of a line of ``RUN_WORDS`` words or more come from its runs of three words.
    """
    text = b" ".join(lines)
    keys = word_keys(text)
    owners, found = [], []
    if (long := sizes >= RUN_WORDS).any():
        owners.append(np.repeat(np.flatnonzero(long), RUNS))
        found.append(lowest_runs(keys[np.repeat(long, sizes)], sizes[long]).ravel())
    if (short := sizes <= LONGEST_WORDS).any():
        letters = np.diff(np.flatnonzero(np.frombuffer(text + b" ", np.uint8) == 32), prepend=-1) - 1
        own = np.repeat(short, sizes)
        line, pairs = longest_words(keys[own], letters[own], sizes[short], unspaced[short], share)
        owners.append(np.flatnonzero(short)[line])
        found.append(pairs)
    owner, slots = np.concatenate(owners), np.concatenate(found).astype(np.uint32).view(np.int32)
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(lines))))
    return simhashes_of(*distinct_words(keys, sizes)), pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(slots[np.argsort(owner, kind="stable")]))


def line_table(documents: DataFrame, min_chars: int, similarity: float) -> DataFrame:
    """doc_id, number (from 0) and key of every line that is not blank.

    The key is a hash of the words, or of the line itself if it has none. Lines of ``min_chars`` or more also have
    their SimHash, their length, their slots and how many of these come from runs of words.
    """
    def scan(batches):
        for batch in chunks(batches, "text", 2 << 20):
            owners, numbers, keys, long, parts, chars = [], [], [], [], [], []
            for doc_id, data in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"])):
                for number, line in enumerate(data.split(b"\n")):
                    if not (line := line.strip()):
                        continue
                    key = b" ".join(normal(line))
                    if key and len(key) >= min_chars and (n := len(key.decode("utf-8", "replace"))) >= min_chars:
                        long.append(len(keys))
                        parts.append(features(key))
                        chars.append((n, len(parts[-1]) > key.count(b" ") + 1))
                    owners.append(doc_id)
                    numbers.append(number)
                    keys.append(key or b" " + line)
            if keys:
                at = np.full(len(keys), -1)
                at[long] = np.arange(len(long))
                at = pa.array(at, mask=at < 0)
                bits, size, slots = pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.list_(pa.int32()))
                runs = pa.array([], pa.int32())
                if long:
                    spaced, sizes = [b" ".join(x) for x in parts], np.array([len(x) for x in parts])
                    n, unspaced = np.array(chars).T
                    bits, slots = slots_of(spaced, sizes, unspaced > 0, 1 - similarity)
                    bits, size = pa.array(bits.view(np.int64)), pa.array(n, pa.int32())
                    runs = pa.array(np.where(sizes >= RUN_WORDS, RUNS, 0), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(owners, pa.int64()), "number": pa.array(numbers, pa.int32()),
                    "key": hashes(keys).view(np.int64), "bits": bits.take(at), "size": size.take(at),
                    "slots": slots.take(at), "runs": runs.take(at)})

    return (documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(scan, "doc_id long, number int, key long, bits long, size int, slots array<int>, runs int"))


def same_start(a: str | list[str], b: str | list[str]) -> int:
    """How many characters or words both begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def trimmed(a: str | list[str], b: str | list[str]) -> tuple[str | list[str], str | list[str]]:
    """Both without what they begin and end with alike."""
    same = same_start(a, b)
    a, b = a[same:], b[same:]
    same = same_start(a[::-1], b[::-1])
    return a[:len(a) - same], b[:len(b) - same]


def edit_distance(a: str | list[str], b: str | list[str]) -> int:
    """Levenshtein distance in characters or words, a column of the table at a time as bits of a whole number."""
    a, b = trimmed(a, b)
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = full, 0
    for c in b:
        equal = places.get(c, 0)
        flat = (((equal & up) + up) ^ up) | equal | down
        rise, fall = (down | ~(flat | up)) & full, up & flat
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = (fall | ~(equal | down | rise)) & full, rise & (equal | down)
    return distance


def within(a: str, b: str, limit: int) -> bool:
    """Whether the edit distance is ``limit`` or less.

    Only the part of the table up to ``limit`` off its diagonal is computed, until the diagonal that ends in the last
    cell, whose values never fall, is over the limit.
    """
    apart = len(a) - len(b)
    if abs(apart) > limit:
        return False
    places: dict[str, int] = {}
    for i, c in enumerate(a, limit):
        places[c] = places.get(c, 0) | 1 << i
    full, last, distance = (1 << 2 * limit + 1) - 1, 1 << limit + apart, max(apart, 0)
    up, down = full >> limit << limit, 0
    for j, c in enumerate(b):
        equal = places.get(c, 0) >> j & full
        flat = ((((equal & up) + up) ^ up) | equal | down) & full
        if not flat & last:
            distance += 1
            if distance > limit:
                return False
        rise = down | (flat | up) ^ full
        fall, flat = flat & up, flat >> 1
        up, down = fall | (flat | rise) ^ full, flat & rise
    return True


def step_by_step(a: str, b: str, allowed: float, ahead: int = 8) -> float:
    """The cost of turning one line into the other from word to word: their edit distance or more.

    Where the words differ, the next ones that both have are looked for up to ``ahead`` words on. The cost is infinite
    if there are none, or once it is over ``allowed``.
    """
    x, y = ([word + " " for word in line.split(" ")] for line in (a, b))
    i = j = cost = 0
    while cost <= allowed:
        while i < len(x) and j < len(y) and x[i] == y[j]:
            i, j = i + 1, j + 1
        if i == len(x) or j == len(y):
            cost += sum(map(len, x[i:])) + sum(map(len, y[j:]))
            return cost if cost <= allowed else float("inf")
        left, right = x[i:i + ahead + 1], y[j:j + ahead + 1]
        p, q = next(((p, n - p) for n in range(1, ahead + 1) for p in range(max(0, n - len(right) + 1), min(n + 1, len(left)))
                     if left[p] == right[n - p]), (len(left), len(right)))
        cost += edit_distance("".join(left[:p]), "".join(right[:q]))
        i, j = i + p, j + q
    return float("inf")


def alike(a: str, b: str, similarity: float, by_word: bool = True) -> bool:
    """Whether the edit distance leaves this share of the longer line, or more.

    ``by_word`` first tries to get there from word to word. That is quicker for lines with few changes and wasted on
    others; the answer is the same.
    """
    longer = max(len(a), len(b))
    allowed = (1 - similarity) * longer + 1e-9
    if abs(len(a) - len(b)) > allowed:
        return False
    a, b = trimmed(a, b)
    if max(len(a), len(b)) <= allowed:
        return True
    return by_word and step_by_step(a, b, allowed) <= allowed or within(a, b, int(allowed))


def meetings(table: pa.Table, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (bits, size, slot, earlier; in order of slot) of one slot that are worth comparing, by parts.

    These are pairs whose lengths and SimHashes allow it and that have no ``earlier`` slot in common.
    """
    slots, bits, size = table["slot"].to_numpy(), table["bits"].to_numpy(), table["size"].to_numpy()
    lists = table["earlier"].combine_chunks()
    counts = lists.value_lengths().to_numpy()
    # What fills a row up differs from all slots and from other rows.
    earlier = np.repeat((np.arange(len(slots)) + (1 << 32))[:, None], RUNS, axis=1)
    row = np.repeat(np.arange(len(slots)), counts)
    earlier[row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)] = lists.flatten().to_numpy()
    step, a = 1, np.arange(len(slots))
    while (a := a[a + step < len(slots)]).size:
        a = a[slots[a] == slots[a + step]]
        shorter, longer = np.minimum(size[a], size[a + step]), np.maximum(size[a], size[a + step])
        limit = np.clip(BITS_BY_LENGTH // shorter, LONG_BITS, SHORT_BITS)
        near = a[(np.bitwise_count((bits[a] ^ bits[a + step]).view(np.uint64)) <= limit)
                 & (longer - shorter <= (1 - similarity) * longer + 1e-9)]
        near = near[(earlier[near] != earlier[near + step]).all(axis=1)]
        yield near, near + step
        step += 1


def with_partner(table: pa.Table, similarity: float) -> pa.Table:
    """Rows that have another one of their slot to be compared with."""
    table, near = table.sort_by("slot"), np.zeros(len(table), bool)
    for a, b in meetings(table, similarity):
        near[a] = near[b] = True
    return table.filter(pa.array(near))


def links(table: pa.Table, similarity: float) -> pa.Table:
    """Edges that connect the alike lines of each slot, from rows (key, bits, size, slot, earlier, line).

    A pair is only compared while its lines are in different sets, so lines that are all alike cost few
    comparisons each, and by character only if common words hold half the letters of the longer line.
    """
    table = table.sort_by([("slot", "ascending"), ("key", "ascending")])
    slots, keys = table["slot"].to_numpy(), table["key"].to_numpy()
    # A repeated document brings its lines again.
    table = table.filter(pa.array(np.append(True, (slots[1:] != slots[:-1]) | (keys[1:] != keys[:-1]))[:len(keys)]))
    keys, first, line = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
    lines = table["line"].take(pa.array(first)).to_pylist()
    bags: dict[int, tuple[set[bytes], int]] = {}

    def bag(i: int) -> tuple[set[bytes], int]:
        if i not in bags:
            words = set(features(lines[i].encode()))
            bags[i] = words, sum(map(len, words))
        return bags[i]

    def same(i: int, j: int) -> bool:
        (a, m), (b, n) = bag(i), bag(j)
        shared, longer = sum(map(len, a & b)), max(m, n)
        return 2 * shared >= longer and alike(lines[i], lines[j], similarity, shared >= MOSTLY_SHARED * longer)

    sets, edges, different = Forest(len(keys)), [], set()
    for a, b in meetings(table, similarity):
        a, b = line[a], line[b]
        apart = sets.roots(a) != sets.roots(b)
        pairs = set(zip(np.minimum(a, b)[apart].tolist(), np.maximum(a, b)[apart].tolist())) - different
        found = [(i, j) for i, j in pairs if same(i, j)]
        different |= pairs.difference(found)
        if found:
            edges.append(np.array(found))
            sets.join(*edges[-1].T)
    a, b = keys[np.concatenate(edges)].T if edges else (keys[:0], keys[:0])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def split_slots(slots: DataFrame, folder: str, largest: int) -> DataFrame:
    """The rows, with each slot of more than ``largest`` of them split so that any two of its rows still meet somewhere.

    Such a slot is dealt into parts, and there is a new slot for each two parts. Twice ``largest`` rows meet in it.
    """
    spark = slots.sparkSession
    slots.groupBy("slot").agg(F.count("*").alias("n")).where(F.col("n") > largest).write.parquet(f"{folder}/large")
    large = spark.read.parquet(f"{folder}/large")
    if large.isEmpty():
        return slots
    parts = F.ceil(F.coalesce("n", F.lit(1)) / largest).cast("int")
    own = F.pmod(F.xxhash64("key"), F.col("parts"))
    pair = F.xxhash64("slot", F.least("own", "other"), F.greatest("own", "other")).bitwiseOR(F.lit(-1 << 63))
    return (slots.join(large, "slot", "left").withColumn("parts", parts).withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1L)")))
            .withColumn("slot", F.when(F.col("parts") == 1, F.col("slot")).otherwise(pair)).select(slots.columns))


def repeated_lines(documents: DataFrame, min_chars: int = 9, similarity: float = 0.8,
                   shard_rows: int = 50_000, largest: int = 10_000) -> DataFrame:
    """Lines to remove so that one of each connected group of alike lines is left: doc_id, numbers.

    Lines are alike if their words are equal, or if both have ``min_chars`` characters or more and their edit
    similarity is ``similarity`` or more. Of those, lines are compared that share two of their longest words (up to 24
    words, see ``longest_words``) or one of their lowest runs of three words (from 12 words, see ``lowest_runs``), and whose
    SimHashes are at most 16 bits apart, or up to 34 if short. The one that stays is the first by doc_id and number.
    At most about ``2 * largest`` lines are compared at once.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "lines")
    line_table(documents, min_chars, similarity).write.parquet(f"{folder}/all")
    every = spark.read.parquet(f"{folder}/all")
    (every.groupBy("key", "bits", "size").agg(F.min(F.struct("doc_id", "number", "slots", "runs")).alias("first"), F.count("*").alias("n"))
     .select("key", "bits", "size", "n", F.struct("first.doc_id", "first.number").alias("first"), "first.slots", "first.runs")
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    shards = distinct.count() // shard_rows + 1
    # Lines that share several runs are compared in the first of these slots only.
    earlier = F.when(F.col("at") < F.col("runs"), F.slice("slots", F.lit(1), F.col("at"))).otherwise(F.array().cast("array<int>"))
    slots = split_slots(distinct.where("bits is not null").select("*", F.posexplode("slots").alias("at", "slot")).select(
        "key", "bits", "size", F.col("slot").cast("long"), earlier.alias("earlier")), folder, largest)
    shard = F.pmod(F.xxhash64("slot"), F.lit(shards * 8))
    (slots.groupBy(shard).applyInArrow(lambda table: with_partner(table, similarity),
                                       "key long, bits long, size int, slot long, earlier array<int>")
     .write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")

    def fetch(batches):
        for batch in chunks(batches, "text", 2 << 20):
            rows, sizes = batch["wanted"].flatten(), batch["wanted"].value_lengths().to_pylist()
            numbers, lines = iter(rows.field("number").to_pylist()), []
            for data, n in zip(as_bytes(batch["text"]), sizes):
                own, known = data.split(b"\n"), {}
                for number in islice(numbers, n):
                    if number not in known:  # another document of this doc_id may have fewer lines
                        known[number] = b" ".join(normal(own[number])) if number < len(own) else b""
                    lines.append(known[number])
            same = pa.array(hashes(lines).view(np.int64) == rows.field("key").to_numpy())
            text = pa.array([x.decode("utf-8", "replace") for x in lines], pa.string())
            names = ["key", "bits", "size", "slot", "earlier"]
            yield pa.RecordBatch.from_arrays([*(rows.field(x) for x in names), text], [*names, "line"]).filter(same)

    wanted = (near.join(distinct.select("key", "first"), "key").groupBy("first.doc_id")
              .agg(F.collect_list(F.struct("key", "first.number", "bits", "size", "slot", "earlier")).alias("wanted")))
    lines = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted, "doc_id")
             .select("text", "wanted").mapInArrow(fetch, "key long, bits long, size int, slot long, earlier array<int>, line string"))
    edges = lines.groupBy(shard).applyInArrow(lambda table: links(table, similarity), "a long, b long")
    groups = connected_components(edges).select(F.col("id").alias("key"), "component_id")
    known = distinct.join(groups, "key", "left").withColumn("grp", F.coalesce("component_id", "key"))
    kept = known.where("component_id is not null").groupBy("grp").agg(F.min("first").alias("kept"))
    repeated = known.join(kept, "grp", "left").where("n > 1 or kept is not null").select(
        "key", F.coalesce("kept", "first").alias("kept"))
    return (every.join(repeated, "key").where("doc_id != kept.doc_id or number != kept.number")
            .groupBy("doc_id").agg(F.collect_set("number").alias("numbers")))


def without_repeated_lines(documents: DataFrame, min_chars: int = 9, similarity: float = 0.8) -> DataFrame:
    """The documents without lines that repeat an earlier one, and how many each lost (``lines_removed``).

    Takes ``doc_id`` and ``text``; all columns are returned, ``text`` shortened (a column that is
    already called ``lines_removed`` is replaced). Lines of fewer than ``min_chars`` characters only go
    if they repeat one exactly, but for case and punctuation. Blank lines stay. A null text stays null; a text whose lines all repeat becomes empty. Rows without doc_id are
    neither changed nor compared; rows with one doc_id are edited alike. No rows give none.
    """
    own, numbers = free_names(documents.columns, "own_id", "numbers")
    drop = repeated_lines(documents, min_chars, similarity).select(F.col("doc_id").alias(own), F.col("numbers").alias(numbers))
    joined = documents.drop("lines_removed").join(drop, F.col("doc_id").cast("long") == F.col(own), "left")
    left = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(numbers, i))
    text = F.when(F.col(numbers).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.withColumn("text", text).withColumn(
        "lines_removed", F.coalesce(F.size(numbers), F.lit(0))).drop(own, numbers)
