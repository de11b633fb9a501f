"""Positional inverted index for phrase search, using only built-in Spark functions.

Postings are stored as a Parquet table. Each file covers one segment of the documents and is sorted
by term, so the build never shuffles postings and frequent words cause no hot partitions. A search
generates candidates from each phrase's rarest term, filters them by its second rarest term, and
reads the other terms' posting lists only for the remaining documents.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from corate.llm.selection import DOC_KEY_COLUMNS, select_with_doc_key
from corate.operators.skew import look_up, spread
from corate.sources.scratch import counted, materialize
from corate.sources.tables import write_table

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Bytes of text per segment. Sorting its postings takes twelve times as much memory.
SEGMENT_BYTES = 6 << 20
# Positions per range join block. Blocking avoids a cross join of all occurrences in a long document.
BLOCK_WORDS = 32


def extract_words(text: Column | str) -> Column:
    """Tokenize a text into words, preserving case."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Return the 64-bit hash of a word after lowercasing ASCII letters only."""
    is_ascii = length(word) == octet_length(word)
    lowercased = when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
    return xxhash64(lowercased)


@dataclass(frozen=True)
class PhraseIndex:
    """Index of persisted ``postings`` (``term, doc, position``), where ``doc`` identifies an indexed row.

    Each document ends with a sentinel posting that has a null term and holds its ``source``.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index every word of every document and write the postings to a new directory."""
        keyed_docs = select_with_doc_key(docs, spark_partition_id().alias("origin"))
        n_bytes = keyed_docs.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        keyed_docs = spread(
            keyed_docs, *DOC_KEY_COLUMNS, "origin", work=n_bytes, per_task=SEGMENT_BYTES
        )
        keyed_docs = keyed_docs.withColumn("doc", monotonically_increasing_id())
        with_sentinel = array_append(extract_words("text"), lit(None).cast("string"))
        words = keyed_docs.select(
            "doc",
            "doc_id",
            "text_hash",
            posexplode(with_sentinel).alias("position", "word"),
        )
        postings = words.select(
            when(isnotnull("word"), term_of(col("word"))).alias("term"),
            "doc",
            "position",
            when(isnull("word"), struct("doc_id", "text_hash")).alias("source"),
        )
        return cls(write_table(postings.sortWithinPartitions("term"), path))

    def documents(self) -> DataFrame:
        """Return ``doc, doc_id, text_hash, n_words`` for each indexed row."""
        return self.postings.filter("term is null").selectExpr(
            "doc", "source.*", "bigint(position) as n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase, doc, first, last, gaps`` matches for distinct rows of a numeric ``phrase`` and ``terms``.

        A match contains the terms in order from position ``first`` to ``last``, with ``gaps``
        intervening words (at most ``slop``, and 0 for an exact match). Each ``first`` is reported
        once, with the fewest gaps. An empty phrase never matches.
        """
        terms = self._by_rarity(phrases)
        starts = self._starts(terms, slop)
        probes = look_up(starts, terms.drop("rarity"), ["phrase"], ["doc", "start"])
        joined = probes.join(
            _replicate_postings_to_blocks(self._lists(terms, starts), slop),
            _proximity_condition(slop),
        )
        hits = array_sort(collect_list(struct("offset", "position"))).alias("hits")
        candidates = joined.groupBy("phrase", "doc", "start", "length").agg(hits)

        # From each occurrence of the first term, greedily match the next occurrence of each following term.
        match_sql = """aggregate(hits, struct(0 as offset, first as position),
            (so_far, hit) -> if(hit.offset = so_far.offset + 1 and hit.position > so_far.position, hit, so_far))"""
        anchored = candidates.withColumn(
            "first", expr("explode(filter(hits, hit -> hit.offset = 0).position)")
        )
        full_matches = anchored.withColumn("end", expr(match_sql)).filter(
            "end.offset = length - 1"
        )
        matches = full_matches.groupBy("phrase", "doc", "first", "length").agg(
            F.min("end.position").alias("last")
        )
        matches = matches.selectExpr(
            "phrase", "doc", "first", "last", "last - first + 1 - length as gaps"
        )
        return matches.filter(col("gaps") <= slop)

    def _lists(self, terms: DataFrame, docs: DataFrame | None = None) -> DataFrame:
        """Return the postings for ``terms``, optionally restricted to ``docs``."""
        postings = self.postings.select("term", "doc", "position")
        for key, filter_df in (("term", terms), ("doc", docs)):
            if filter_df is not None:
                keys = counted(filter_df.select(key).distinct())
                postings = look_up(
                    postings, keys, [key], ["doc", "position"], "left_semi"
                )
        return postings

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ``rarity`` (1 is rarest), dropping phrases with an unindexed term."""
        terms = phrases.selectExpr(
            "phrase", "size(terms) as length", "posexplode(terms) as (offset, term)"
        )
        term_counts = counted(self._lists(terms).groupBy("term").count())
        ranked = look_up(terms, term_counts, ["term"], ["phrase"], "left").selectExpr(
            *terms.columns,
            "row_number() over (partition by phrase order by count, offset) as rarity",
            "count(count) over (partition by phrase) = length as possible",
        )
        return materialize(ranked.filter("possible").drop("possible"))

    def _starts(self, terms: DataFrame, slop: int) -> DataFrame:
        """Return candidate start positions (``phrase, doc, start``) from each phrase's two rarest terms."""
        rarest = terms.filter("rarity = 1").select("term", "phrase", "offset")
        second_rarest = terms.filter("rarity = least(length, 2)").select(
            "phrase", "term", "offset"
        )
        postings = materialize(self._lists(terms.filter("rarity <= 2")))
        starts = look_up(postings, rarest, ["term"], ["doc", "position"])
        starts = starts.selectExpr("phrase", "doc", "position - offset as start")
        probes = look_up(starts, second_rarest, ["phrase"], ["doc", "start"])
        return materialize(
            probes.join(
                _replicate_postings_to_blocks(postings, slop),
                _proximity_condition(slop),
                "left_semi",
            ).select(*starts.columns)
        )


def _replicate_postings_to_blocks(postings: DataFrame, slop: int) -> DataFrame:
    """Replicate each posting to every block within ``slop`` of its position."""
    bounds = (f"floor((position + {shift}) / {BLOCK_WORDS})" for shift in (-slop, slop))
    blocks_sql = f"explode(sequence({', '.join(bounds)})) as block"
    return postings.selectExpr(
        "term as listed_term", "doc as listed_doc", "position", blocks_sql
    ).hint("merge")


def _proximity_condition(slop: int) -> Column:
    return expr(
        f"""doc = listed_doc and term = listed_term and floor((start + offset) / {BLOCK_WORDS}) = block
        and abs(position - start - offset) <= {slop}"""
    )
