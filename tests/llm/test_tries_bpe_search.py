"""Conversation tries, byte-level BPE and ranked search against plain versions. All texts and chat turns are made up."""

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from starloom.llm import byte_bpe, search, tries
from starloom.llm.queries import joined_sha256, tokenizer

TURNS = "conv_id long, turn long, role string, text string, depth string, ends int"


def brute_trie(convs):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, found = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        m = members[path]
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = sum(saved[p] for p in children[path]) + ((len(m) - 1) * len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(path))
        found[min(m), len(path)] = (min(members[path[:-1]]) if path else None, len(m), len(children[path]), leaves[path],
                                    saved[path], hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return found


def rows_of(trie):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in trie.nodes.join(joined_sha256(trie.ends), ["conv_id", "depth"], "left").collect()}


@pytest.mark.parametrize("convs, turns", [(1, 100), (3, 7), (4096, 100_000)])
def test_trie_equals_brute_force(spark, convs, turns):
    rng = random.Random(7)
    made = {c: tuple((rng.choice(["user", "bot"]), rng.choice(["a", "béé", ""])) for _ in range(rng.randint(0, 5))) for c in range(120)}
    made |= {c: made[5] for c in range(200, 240)} | {999: made[5] + (("user", "x"),) * 300}
    rows = [(c, d, role or None, text or None, "clash", 1) for c, t in made.items() for d, (role, text) in enumerate(t)]
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    trie = tries.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, convs, turns)
    assert rows_of(trie) == brute_trie(made)


def test_trie_of_odd_turns(spark):
    # A turn without number comes first; a repeated row is a repeated turn; a row without conv_id is left out.
    rows = [(1, 2, "u", "b", "", 1), (1, None, "u", "a", "", 1), (1, 2, "u", "b", "", 1), (None, 1, "u", "a", "", 1), (2, 1, "u", "a", "", 1)]
    found = rows_of(tries.prefix_trie(spark.createDataFrame(rows, TURNS)))
    assert found == brute_trie({1: (("u", "a"), ("u", "b"), ("u", "b")), 2: (("u", "a"),)})
    assert rows_of(tries.prefix_trie(spark.createDataFrame([], TURNS))) == {}


def test_encodings_equal_the_public_library(spark):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())})
    rng = random.Random(5)
    texts = [None, "", "Hello, it's 12 o'clock!  Yes\n\n ", "<|endoftext|>", "日本語の文章 🎉 naïve", "a" * 20_001, "ab" * 4000, " " * 999 + "x"]
    texts += ["".join(rng.choices(letters, k=n)) for letters in ("ab", "aab ", "etaoinshr", "=-*_", "éßñ日本\r\n") for n in (9, 300, 2500)]
    docs = spark.createDataFrame([(i, t, [1], "clash") for i, t in enumerate([*texts, texts[2]])], "doc_id long, text string, ids array<int>, data string")
    found = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    for i, text in enumerate([*texts, texts[2]]):
        assert found[i].ids == plain.encode_ordinary(text or "") and found[i].data == (text or "").encode()
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), ranks), ranks).count() == 0


def test_ids_outside_the_vocabulary():
    words = byte_bpe.Vocabulary(tokenizer("byte_bpe_50k.tiktoken"), remember=3)
    first = words.encode(["one two three four"])
    assert words.encode(["four five", "one two three four"])[1] == first[0]  # known words were forgotten in between
    with pytest.raises(ValueError):
        words.decode(pa.array([[60_000]], pa.list_(pa.int32())))


def brute_rank(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(counted), sum(sum(c.values()) for _, c in counted)
    held, out = Counter(t for _, c in counted for t in c), []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            scores += [(-score, i is None, i)] if score > 0 else []
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [4, 50_000])
def test_ranking_equals_brute_force(spark, block):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.7)) % 80}" for _ in range(4000)] + ["É", "Zoë", "x-y"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(i + 1000, docs[4][1]) for i in range(40)] + [(None, docs[4][1]), (2000, None), (2001, ""), (2002, "w1 " * 30_000), docs[7]]
    items = [(str(i), " ".join(rng.choices(words, k=12))) for i in range(12)] + [("copy", docs[4][1]), (None, "w5 w5 W6"), ("none", None), ("new", "unheard")]
    frame = spark.createDataFrame([(i, t, 1, "clash") for i, t in docs], "doc_id long, text string, rank int, item string").repartition(4)
    found = search.rank(frame, spark.createDataFrame([(*x, 1) for x in items], "item_id string, text string, doc_id int"), 10, block)
    assert sorted(map(tuple, found.collect()), key=str) == brute_rank(docs, items, 10)
    assert search.rank(frame.where(F.lit(False)), spark.createDataFrame(items, "item_id string, text string")).count() == 0
