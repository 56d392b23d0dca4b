"""Byte-level BPE: texts to token ids and back, with DuckDB's recursive queries inside each task."""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import Ids, chunks

#: The published split pattern of the vocabulary: contractions, then words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Each step joins the neighbouring tokens of every open word with the merge table and contracts the
#: word's lowest-ranked pair, the leftmost of equals. A word without such a pair is finished.
CONTRACT = """
with recursive step(word, ids) as (
  select word, ids from words
  union all (
    with best as (
      select word, min(merged::bigint << 32 | place) as pair
      from (select word, unnest(ids[:-2]) as l, unnest(ids[2:]) as r, generate_subscripts(ids[2:], 1) as place from step)
      join merges using (l, r) group by word)
    select word, ids[:(pair & 4294967295) - 1] || [(pair >> 32)::int] || ids[(pair & 4294967295) + 2:]
    from step join best using (word)))
select arg_min(ids, len(ids)) as ids from step group by word order by word"""

#: Ids become the bytes of their tokens, aggregated in the order of the list.
EXPAND = """
select unhex(coalesce(list_aggregate(list_select(tokens, list_transform(ids, lambda i: i::bigint + 1)), 'string_agg', ''), '')) as data
from encoded, (select list(hex order by id) as tokens from vocabulary) order by row"""


def connect(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """DuckDB inside this process, in memory, with one table."""
    db = duckdb.connect(config={"threads": 1})
    db.register("given", table)
    db.execute(f"create table {name} as select * from given")
    db.unregister("given")
    return db


def query(db: duckdb.DuckDBPyConnection, sql: str, name: str, table: pa.Table) -> pa.ChunkedArray:
    db.register(name, table)
    found = db.sql(sql).to_arrow_table().column(0)
    db.unregister(name)
    return found


class Vocabulary:
    """The tokens of a rank file (base64 token and rank a line), and the words encoded so far."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN, remember: int = 300_000):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        if sorted(tokens.values()) != list(range(len(tokens))):
            raise ValueError("ranks must run from 0 without gaps")
        self.tokens, self.split, self.remember = tokens, regex.compile(pattern).findall, remember
        self.bytes = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        self.sizes = np.zeros(len(tokens), np.int64)
        self.sizes[list(tokens.values())] = list(map(len, tokens))
        self.forget()

    @cached_property
    def merges(self) -> duckdb.DuckDBPyConnection:
        """A connection with the merge table: two tokens and the one that they make, whose id is its rank."""
        found = [(self.tokens[t[:i]], self.tokens[t[i:]], rank) for t, rank in self.tokens.items()
                 for i in range(1, len(t)) if t[:i] in self.tokens and t[i:] in self.tokens]
        return connect("merges", pa.table(dict(zip(("l", "r", "merged"), np.array(found, np.int32).reshape(-1, 3).T))))

    @cached_property
    def vocabulary(self) -> duckdb.DuckDBPyConnection:
        """A connection with the bytes of each token."""
        return connect("vocabulary", pa.table({"id": list(self.tokens.values()), "hex": [t.hex() for t in self.tokens]}))

    def forget(self) -> None:
        self.numbers, self.ids, self.ends = Ids(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def contract(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        data = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum([0, *map(len, words)])
        lists = pa.LargeListArray.from_arrays(ends, pa.array(data))
        found = query(self.merges, CONTRACT, "words", pa.table({"word": np.arange(len(words)), "ids": lists}))
        return [x for part in found.chunks for x in np.split(pc.list_flatten(part).to_numpy(), np.cumsum(
            pc.list_value_length(part).to_numpy())[:-1])]

    def contract_long(self, word: bytes, size: int) -> np.ndarray:
        """Token ids of a word of any length, from windows of ``size`` bytes that overlap by half.

        Where two windows hold the same token at the same place, the encoding passes from one to the
        other: tokens that are neighbours in one encoding are so in every one. If some overlap has no
        common token, the windows grow.
        """
        if len(word) <= size:
            return self.contract([word])[0]
        starts = range(0, len(word) - size // 2, size // 2)
        ids, begin = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for start, found in zip(starts, self.contract([word[s:s + size] for s in starts])):
            places = start + np.cumsum(self.sizes[found]) - self.sizes[found]
            if start:
                _, here, there = np.intersect1d(begin << 32 | ids, places << 32 | found, return_indices=True)
                if not len(here):
                    return self.contract_long(word, size * 4)
                parts[-1] = parts[-1][:here[0]]
                found, places = found[there[0]:], places[there[0]:]
            else:
                parts = []
            parts.append(found)
            ids, begin = found, places
        return np.concatenate(parts)

    def learn(self, words: list[str], size: int = 256, batch: int = 50_000) -> None:
        """Encode new words, numbered after those known already."""
        for k in range(0, len(words), batch):
            part = [w.encode() for w in words[k:k + batch]]
            found = self.contract([w if len(w) <= size else b" " for w in part])
            found = [x if len(w) <= size else self.contract_long(w, size) for w, x in zip(part, found)]
            self.ids = np.concatenate([self.ids, *found])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(list(map(len, found))))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text."""
        if len(self.numbers) > self.remember:
            self.forget()
        known = len(self.numbers)
        rows = [np.fromiter(map(self.numbers.__getitem__, self.split(text or "")), np.int32) for text in texts]
        words = np.concatenate(rows)
        self.learn(list(self.numbers)[known:])
        counts = np.diff(self.ends)[words]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(counts.sum()) + np.repeat(self.ends[words] - ends + counts, counts)]
        return pa.ListArray.from_arrays(
            np.append(0, ends)[np.cumsum([0, *map(len, rows)])].astype(np.int32), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.ChunkedArray:
        """Bytes of each list of token ids."""
        used = pc.min_max(pc.list_flatten(ids)).as_py()
        if used["min"] is not None and not 0 <= used["min"] <= used["max"] < len(self.sizes):
            raise ValueError(f"token ids must be 0 to {len(self.sizes) - 1}")
        return query(self.vocabulary, EXPAND, "encoded", pa.table({"row": np.arange(len(ids)), "ids": ids}))


@lru_cache(maxsize=1)
def vocabulary(ranks: bytes, pattern: str) -> Vocabulary:
    """The vocabulary, which a worker keeps from task to task."""
    return Vocabulary(ranks, pattern)


def encode(documents: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """Token ids of every whole text.

    ``ranks`` is the content of a rank file. Takes ``doc_id`` and ``text``, ignores other columns and
    returns ``doc_id`` and ``ids``, a row for each document, repeated ones included. A null or empty
    text has no tokens. Strings of special tokens are ordinary text.
    """
    sent = documents.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches):
        for batch in chunks(batches, "text", 4 << 20):
            ids = vocabulary(sent.value, pattern).encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes, pattern: str = PATTERN, rows: int = 1000) -> DataFrame:
    """The text that the token ids of ``ids`` stand for, as bytes in column ``data`` beside ``doc_id`` and ``ids``.

    ``rows`` lists are decoded at a time. A null or empty list gives no bytes. An id outside the vocabulary is an error.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches):
        for batch in batches:
            for part in (batch.slice(k, rows) for k in range(0, batch.num_rows, rows)):
                data = vocabulary(sent.value, pattern).decode(part["ids"]).combine_chunks()
                yield pa.RecordBatch.from_arrays([*part.columns, data], ["doc_id", "ids", "data"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(scan, f"doc_id {kind}, ids array<int>, data binary")
