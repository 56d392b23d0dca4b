"""Operators on documents against brute-force versions. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import language_model, lines, phrases, sampling, secrets, simhash, unigram
from starloom.llm.queries import tokenizer

KIND = "doc_id long, text string, lang string, component_id string, row int, score string"


def texts(n=60, seed=3):
    rng = random.Random(seed)
    words = [a + b for a in "ka lo mi te ru sha".split() for b in "na po xi dor é".split()]
    out = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 120))) for _ in range(n)]
    out += [None, "", "   ", "one", out[0], out[0], out[1] + " extra", "A  b\tC\n\n" + out[2], "é " * 4000, "x" * 50_000]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash", 1, "clash") for i, t in texts()]
    return spark.createDataFrame([*rows, rows[5]], KIND).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], KIND)


def brute_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    s = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_equal_brute_force(docs, nothing):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, shard_rows=8).collect()}
    prints = {i: brute_fingerprint(t) for i, t in texts()}
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{p:016x}", component[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(docs).count() == docs.count()
    assert simhash.near_duplicates(nothing).count() == 0


def test_phrases_and_loose_matches(spark, nothing):
    item = "the quick brown fox jumps over the lazy dog today and tomorrow"
    loose = "the quick brown red fox jumps over the lazy dog today"
    docs = spark.createDataFrame([(1, f"so: The QUICK brown-fox jumps over the lazy dog today, and more"), (2, loose),
                                  (3, None), (4, "tiny note"), (5, item + " x " + item), (6, "the quick brown fox")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (10, "tiny note"), (11, None), (None, "")], "item_id long, text string")
    found = {r.doc_id: r for r in phrases.contamination(docs, items, block=3).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items, r.n_near) for i, r in found.items()} == {
        1: (13, 11, 1, 0), 2: (11, 0, 0, 1), 3: (0, 0, 0, 0), 4: (2, 2, 1, 0), 5: (25, 24, 1, 0), 6: (4, 0, 0, 0)}
    assert phrases.contamination(nothing, items).count() == 0
    assert phrases.contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_line_fingerprints_equal_a_count_of_bits():
    rng = random.Random(2)
    sizes = [1, 5, 254, 255, 256, 700]
    rows = [" ".join(rng.choice(["ka", "é", "7", "lomi", "x" * 300]) for _ in range(n)).encode() for n in sizes]
    expected = []
    for row in rows:
        own = lines.word_keys(row).tolist()
        assert len(own) == len(row.split()) and len(set(own)) == len(set(row.split()))
        expected.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in own) > len(own)))
    assert lines.simhashes(rows, np.array(sizes)).tolist() == expected


def test_alike_lines_are_those_within_the_edit_distance():
    rng, seen = random.Random(4), set()
    for _ in range(2000):
        a = [rng.choice(["ka", "lomi", "teru", "é"]) for _ in range(rng.randint(1, 30))]
        b = [w for w in a for w in rng.choices([[w], [], [w, "po"], ["shana"]], [12, 1, 1, 1])[0]]
        a, b = " ".join(a), " ".join(b)
        seen.add(expected := lines.edit_distance(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9)
        assert lines.alike(a, b, 0.8) == expected
    assert seen == {True, False}


def test_lines_within_a_limit_are_those_of_that_edit_distance():
    rng, seen = random.Random(5), set()
    for _ in range(2000):
        a = "".join(rng.choice("ab é") for _ in range(rng.randint(0, 30)))
        b = "".join(c for x in a for c in rng.choices([x, "", x + "b", "a"], [12, 1, 1, 1])[0])
        limit = rng.randint(0, 8)
        seen.add(expected := lines.edit_distance(a, b) <= limit)
        assert lines.within(a, b, limit) == expected
        assert lines.step_by_step(a, b, 8) >= lines.edit_distance(a, b)
    assert seen == {True, False}


def test_lines_that_share_only_a_passage_are_not_compared_word_by_word(monkeypatch):
    rng, tried = random.Random(9), []
    by_word = lines.step_by_step
    monkeypatch.setattr(lines, "step_by_step", lambda a, b, allowed: tried.append((a, b)) or by_word(a, b, allowed))
    word = lambda: "".join(rng.choices("aeioukmnst", k=6))
    passage = [word() for _ in range(30)]  # made up, as are all words here
    rows = [" ".join([word() for _ in range(20)] + passage + [word()]) for _ in range(12)]
    rows.append(rows[0].replace(passage[3], "changed").replace(passage[20], "too"))
    n = len(rows)
    table = pa.table({"key": pa.array(range(n), pa.int64()), "bits": pa.array([0] * n, pa.int64()),
                      "size": pa.array([len(x) for x in rows], pa.int32()), "slot": pa.array([1] * n, pa.int64()),
                      "earlier": pa.array([[]] * n, pa.list_(pa.int32())), "line": rows})
    assert [set(x.values()) for x in lines.links(table, 0.8).to_pylist()] == [{0, n - 1}]
    assert len(tried) == 1


def test_frequent_words_alone_do_not_bring_lines_together():
    rng = random.Random(8)
    rows = []
    for k in range(40):  # made up: half of each line's words are one of three
        words = [f"own{k}x{i}" for i in range(25)] + rng.choices(["the", "of", "and"], k=25)
        rows.append(" ".join(rng.sample(words, 50)).encode())
    bits, _ = lines.slots_of(rows, np.full(40, 50), np.zeros(40, bool), 0.2)
    apart = np.bitwise_count(bits[:, None] ^ bits[None, :])[np.triu_indices(40, 1)]
    assert apart.min() > lines.LONG_BITS


def test_edit_distance_and_repeated_lines(spark, nothing):
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in "ab")
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i] + [0] * len(b) if not (old := row) else [i, *old[1:]]
            for j, y in enumerate(b, 1):
                row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y))
        assert lines.edit_distance(a, b) == row[-1]
    long = " ".join(f"word{i}" for i in range(150))
    docs = spark.createDataFrame([
        (1, f"{long}\nyes\nonly here are these five words", "k"), (2, f"{long.upper()}!\nyes", "k"), (3, None, "k"), (4, "", "k"),
        (5, f"own line with enough words in it\n{long} changed", "k"), (None, long, "k")], "doc_id long, text string, number string")
    out = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert out == {1: f"{long}\nyes\nonly here are these five words", 2: "", 3: None, 4: "",
                   5: "own line with enough words in it", None: long}
    assert lines.without_repeated_lines(nothing).count() == 0


def test_short_lines_and_scripts_without_spaces(spark):
    rng = random.Random(6)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400))  # made up
    near = chinese[:200] + "好" + chinese[201:]
    docs = spark.createDataFrame([
        (1, f"All rights reserved.\n\n***\n{chinese}\nสวัสดี"), (2, "First\nall rights reserved\n\n***\n---\nสวัสดี"),
        (3, f"{near}\nAll rights\n\n"), (4, chinese)], "doc_id long, text string")
    out = {r.doc_id: (r.text, r.lines_removed) for r in lines.without_repeated_lines(docs).collect()}
    assert out == {1: (f"All rights reserved.\n\n***\n{chinese}\nสวัสดี", 0), 2: ("First\n\n---", 3),
                   3: ("All rights\n\n", 1), 4: ("", 1)}


def test_language_model_base_scores(docs, nothing):
    found = language_model.score(docs, F.col("doc_id") % 3 != 0, head_rows=10).collect()
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts()}
    counts = Counter(w for r in docs.collect() if r.doc_id % 3 for w in tokens[r.doc_id])
    n, v = sum(counts.values()), len(counts)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    assert language_model.score(nothing, F.lit(True)).count() == 0


def test_filter_never_underestimates(spark):
    keys = language_model.hashes(str(i).encode() for i in range(3000))
    n = np.arange(3000) % 40 + 1
    counts = spark.createDataFrame([(int(k), int(c), 1) for k, c in zip(keys.view(np.int64), n)], "key long, n long, size int")
    levels = language_model.build_filter(counts, 1 << 20).levels(keys)
    assert (levels >= language_model.level(n)).all() and (levels == language_model.level(n)).mean() > 0.9


def test_token_counts_equal_the_tokenizer(docs, nothing):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto.FromString(tokenizer())
    model.trainer_spec.model_type = 1  # the same pieces, as a unigram vocabulary
    for piece in model.pieces:
        piece.score = max(piece.score, -50_000)
    content = model.SerializeToString()
    library = SentencePieceProcessor(model_proto=content)
    own = dict(texts())
    for r in unigram.count_tokens(docs, content).where("doc_id < 67").collect():
        assert r.n_tokens == len(library.encode(own[r.doc_id] or ""))
    assert unigram.count_tokens(nothing, content).count() == 0


def test_sampled_encodings_differ_repeat_and_decode(docs, nothing):
    model = tokenizer()
    drawn = sampling.encode(docs, model, samples=3)
    rows = sampling.decode(drawn, model, into="back").collect()
    own = dict(texts())
    assert all(r.back == (own[r.doc_id] or "") for r in rows)
    assert all(r.restored for r in rows)
    ways = {(r.doc_id, r.sample): tuple(r.ids) for r in rows}
    assert len({(i, w) for (i, _), w in ways.items()}) == len(ways)
    assert ways == {(r.doc_id, r.sample): tuple(r.ids) for r in sampling.encode(docs.repartition(5), model, samples=3).collect()}
    assert sampling.encode(nothing, model).count() == 0


def test_first_sample_follows_the_probabilities():
    words = unigram.vocabulary(tokenizer())
    lattice = sampling.Lattice(["▁the"], words, sampling.Prefixes(words), sampling.log_probabilities(words, 0.3))
    n = 20_000
    rounds, _ = sampling.search(lattice, np.zeros(n, int), np.ones(n, int), sampling.mix(np.arange(n, dtype=np.uint64)), 1)
    often = Counter(map(tuple, rounds[0][1]))
    for way, log_p in {tuple(w): p for w, p in zip(rounds[0][1], rounds[0][2])}.items():
        assert abs(often[way] / n - math.exp(log_p)) < 0.02


def test_secret_scan_on_held_out_findings(spark, nothing):
    rng = random.Random(5)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ234567") for _ in range(16))  # made up
    rows = [(i, "some plain words " + (key() if i % 2 else "overlongcompoundword") + " and more") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    findings = spark.createDataFrame([(i, 3, bool(i % 2)) for i in range(120)], "doc_id long, position int, is_secret boolean")
    found = secrets.scan(docs, findings).collect()
    held_out = [r.secret == bool(r.doc_id % 2) for r in found if r.doc_id >= 120]
    assert len(found) == 200 and len(held_out) == 80 and sum(held_out) >= 78
    assert secrets.scan(nothing, findings).count() == 0


def test_every_credential_of_a_word_is_a_candidate(spark):
    key, other = "AKIA" + "MADEUPFORTHETEST", "0123456789abcdef" * 2  # made up
    docs = spark.createDataFrame([
        (1, f"export aws_secret_access_key={other} now"), (2, f'{{"long_name_of_the_key":"{key}","b":"{other}"}}'),
        (3, f"token {key}")], "doc_id long, text string")
    found = {(r.doc_id, r.position, r.part): (r.value, r.lead) for r in secrets.candidates(docs).collect()}
    assert found == {
        (1, 1, 0): ("aws_secret_access_key", ""), (1, 1, 1): (other, "aws_secret_access_key="),
        (2, 0, 0): ("long_name_of_the_key", '{"'), (2, 0, 1): (key, 'long_name_of_the_key":"'),
        (2, 0, 2): (other, f'{key}","b":"'), (3, 1, 0): (key, "")}
    features = {(r.doc_id, r.part): (r.assigned, r.named)
                for r in secrets.with_features(secrets.candidates(docs), ["now"]).collect()}
    assert features[1, 1] == (True, True) and features[3, 0] == (False, True)
    nothing_learnt = secrets.scan(docs, spark.createDataFrame([], "doc_id long, position int, is_secret boolean"))
    assert nothing_learnt.where("secret").count() == 6


def test_corpus_keeps_documents_without_id_and_one_of_each_copy(spark, sf0001):
    item = next(x for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()
                for x in r if isinstance(x, str) and len(x.split()) >= 12)
    plain = [" ".join(f"{w}{i}" for i in range(40)) for w in ("ka", "lo", "mi")]
    rows = [(1, plain[0]), (1, plain[0]), (None, plain[1]), (None, plain[0]), (2, plain[2]), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    assert Counter(map(tuple, once.collect())) == Counter([(1, plain[0]), (None, plain[1]), (2, plain[2]), (None, item)])
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, sf0001)
    assert Counter(map(tuple, clean.collect())) == Counter(rows[:-1])


def changed_lines(rng: random.Random, sizes: range, n: int) -> list[tuple[str, str]]:
    """Made-up lines, each with one that differs by a word put in, left out or replaced and has 0.8 of it or more."""
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randint(1, 10))) for _ in range(3000)]
    out = []
    while len(out) < n:
        words = rng.choices(vocabulary, [1 / (i + 3) for i in range(3000)], k=rng.choice(sizes))
        at, new = rng.randrange(len(words)), rng.choice(vocabulary)
        other = words[:at] + rng.choice([[new], [], [words[at], new]]) + words[at + 1:]
        a, b = " ".join(words), " ".join(other)
        if a != b and min(len(a), len(b)) >= 9 and lines.edit_distance(a, b) <= 0.2 * max(len(a), len(b)):
            out.append((a, b))
    return out


@pytest.mark.parametrize("largest", [10_000, 40])
def test_nearly_all_changed_lines_are_found_at_every_length(spark, largest):
    rng, sizes = random.Random(9), [range(3, 5), range(5, 10), range(10, 20), range(20, 50), range(50, 100), range(100, 200)]
    found = [changed_lines(rng, size, 60) for size in sizes]
    rows = [(1000 * k + i + 500 * second, pair[second]) for k, part in enumerate(found) for i, pair in enumerate(part) for second in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    gone = {r.doc_id for r in lines.repeated_lines(docs, largest=largest).collect()}
    for k in range(len(sizes)):
        assert sum(1000 * k + 500 + i in gone for i in range(60)) >= 54
    texts = [b for _, b in sorted(rows)]
    alone = {i for i, a in sorted(rows) if not any(a is not b and lines.alike(a, b, 0.8) for b in texts)}
    assert not gone & alone


def test_lines_that_share_several_slots_are_compared_in_the_first():
    table = pa.table({"bits": [5, 5, 5, 5], "size": pa.array([90] * 4, pa.int32()), "slot": [1, 1, 2, 2],
                      "earlier": pa.array([[], [], [1], [1]], pa.list_(pa.int32()))})
    assert [(a.tolist(), b.tolist()) for a, b in lines.meetings(table, 0.8) if len(a)] == [([0], [1])]


def test_repeated_lines_of_documents_that_share_a_doc_id(spark):
    line = "one line of many words that two documents of other ids nearly have in common"
    docs = spark.createDataFrame([(1, f"short\nown\n{line}"), (1, "short"), (2, f"{line}s")], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in lines.without_repeated_lines(docs).collect() if r.doc_id == 2} == {(2, "")}


def test_smoothing_weights_come_from_texts_of_every_length(spark):
    docs = spark.createDataFrame([(1, "left right " * 30_000)], "doc_id long, text string")
    (row,) = language_model.score(docs, F.lit(True)).collect()
    assert -1000 < row.score < 0  # -7500 with equal weights: each word is certain after the other, but half as likely alone
