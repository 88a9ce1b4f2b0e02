"""Token counts of a corpus by source, language and tokenizer version, kept up to date by changes.

Documents are counted once. When documents arrive, go or change, only the signed difference of
their counts is added to the totals.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.words import row_blocks
from tablelearn.operators.totals import RunningTotals

# How the byte-pair vocabularies split text before merging.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
REMEMBERED_WORDS = 200_000
KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


class _OpenEnd(Exception):
    """A word that ends in white space, which the next space may join."""


class WordCounter(dict):
    """Token counts of texts, from remembered counts of their words.

    The split pattern always breaks before a space that follows a visible character, so a text's
    tokens are those of its words, each with the space before it. Texts where white space meets a
    space are encoded whole.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> int:
        if not word or word[-1].isspace():
            raise _OpenEnd
        n = len(self.encode(" " + word))
        if len(word) <= 64 and len(self) < REMEMBERED_WORDS:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return len(self.encode(first)) + sum(map(self.__getitem__, rest))
            except _OpenEnd:
                pass
        return len(self.encode(text))


_counters: dict[str, WordCounter] = {}


def _counter(data: bytes, name: str) -> WordCounter:
    """The counter for a rank file, built once per Python worker."""
    if name not in _counters:
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
        encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        _counters[name] = WordCounter(encoding.encode_ordinary)
    return _counters[name]


def count_tokens(docs: DataFrame, rank_file: str, tokenizer: str, text_col: str = "text") -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of every document, over its whole text.

    `rank_file` is the path of a byte-pair rank file where the job is started; `tokenizer` names
    its version. Null and empty texts have no tokens.
    """
    with open(rank_file, "rb") as file:  # a vocabulary: a few MB whatever the corpus
        held = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(held.value, tokenizer)
        for batch in batches:
            counts = [counter.count(t.as_py()) if t.is_valid else 0 for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(counts, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "source", "lang", F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, source string, lang string, tokens bigint")
    return counted.withColumn("tokenizer", F.lit(tokenizer))


def count_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Signed changes (source, lang, tokenizer, documents, tokens) from one set of counts to the
    next, both as `count_tokens` gives them; None stands for no documents.

    New documents add their counts, missing ones take theirs back, and revised ones do both, also
    when they moved to another source or language. Unchanged documents cancel out in the sums, so
    no join is needed and repeated ids count as often as they occur.
    """
    sign = lambda df, n: df.select(*KEYS, F.lit(n).cast("long").alias("documents"), (F.col("tokens") * n).alias("tokens"))
    changes = sign(after, 1) if before is None else sign(after, 1).union(sign(before, -1))
    summed = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents != 0 OR tokens != 0")


def token_totals(spark: SparkSession, folder: str) -> RunningTotals:
    """The totals kept in `folder`: `commit(batch, changes)` adds changes, `read()` returns them."""
    return RunningTotals(spark, folder, SCHEMA, KEYS)
