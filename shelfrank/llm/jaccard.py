"""An exact similarity join on word shingles, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Documents are joined on the rare shingles in their prefixes. Length, position and suffix filters run inside the join,
and each remaining candidate pair is verified once against the original text.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import sum_columns
from shelfrank.llm.components import connected_components
from shelfrank.llm.prefixes import SUFFIX_RANGES, build_rare_first_prefixes
from shelfrank.operators.joins import lookup_join, measure_size, materialize_with_size
from shelfrank.runtime import materialize, spill


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    ASCII letters are lowercased and text is split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank texts have no shingles and never match, nor do rows with a null id. Rows
    that share an id are treated as one document with the matches of all their texts. Other columns are ignored, and
    empty input produces empty results. Documents with identical shingle sets form an equivalence class, and only its
    representative, the document with the lowest id, takes part in the join.

    Shingles are counted in roughly one bucket per ``bucket_bytes`` of text, and no task compares more than about
    ``tile_rows`` squared pairs for a single token. Neither setting affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        min_percent: int = 80,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        tile_rows: int = 512,
        bucket_bytes: int = 8 << 20,
    ) -> None:
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the similarity must be above 0 and at most 100"
            )
        self._shingle_words = shingle_words
        self._min_percent = min_percent
        self._tile_rows = tile_rows
        texts = docs.select(
            F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
        )
        self._sets = spill(
            build_rare_first_prefixes(texts, shingle_words, min_percent, bucket_bytes)
        )
        self._linkable = self._sets.where("doc_id IS NOT NULL AND n_shingles > 0")
        set_aggs = [F.any_value(name).alias(name) for name in ("n_shingles", "prefix")]
        by_set = self._linkable.groupBy("fingerprint")
        self._classes = spill(
            by_set.agg(
                F.min("doc_id").alias("doc_id"),
                F.max("doc_id").alias("last_id"),
                *set_aggs,
            )
        )
        self._postings = spill(_build_shared_postings(self._classes))
        candidate_ids = materialize_with_size(
            self._postings.select("doc_id").distinct()
        )
        self._texts = spill(
            lookup_join(texts, candidate_ids, "doc_id", "semi", salt="text").distinct()
        )

    def copies(self) -> DataFrame:
        """Return each non-representative ``doc_id`` with the ``representative`` of its equivalence class."""
        duplicated = self._classes.where("last_id > doc_id").selectExpr(
            "fingerprint", "doc_id AS representative"
        )
        members = self._linkable.select("doc_id", "fingerprint")
        joined = lookup_join(
            members,
            materialize_with_size(duplicated),
            "fingerprint",
            "inner",
            salt="doc_id",
        )
        return (
            joined.where("doc_id != representative")
            .select("doc_id", "representative")
            .distinct()
        )

    def pairs(self) -> DataFrame:
        """Return all matching representatives as ``left_id`` < ``right_id``, ``n_common`` shingles and ``n_union``."""
        return self._verify(
            self._candidates_across(
                self._postings.withColumn("component", F.col("doc_id"))
            )
        )

    def link_counts(self) -> DataFrame:
        """Return each matched ``doc_id`` with ``n_links``, its match count over its own and all matching classes."""
        members = self._linkable.select("fingerprint", "doc_id").distinct()
        sizes = members.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
        )
        sizes = materialize_with_size(sizes)
        pairs = materialize(self.pairs().select("left_id", "right_id").distinct())
        symmetric_pairs = pairs.union(pairs.select("right_id", "left_id")).toDF(
            "doc_id", "other_id"
        )
        neighbors = lookup_join(
            symmetric_pairs, sizes, "doc_id", "inner", salt="other_id"
        )
        neighbor_counts = neighbors.groupBy(F.col("other_id").alias("doc_id")).agg(
            F.sum("count").alias("outside")
        )
        n_links = (F.col("count") - 1 + F.zeroifnull("outside")).alias("n_links")
        linked = (
            sizes.join(neighbor_counts, "doc_id", "left")
            .select("fingerprint", n_links)
            .where("n_links > 0")
        )
        return lookup_join(
            members,
            materialize_with_size(linked),
            "fingerprint",
            "inner",
            salt="doc_id",
        ).drop("fingerprint")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's lowest id) per input row.

        Two passes avoid expanding a large near-duplicate cluster into all its pairs. The first compares each posting
        only with its token's anchor. The second checks every candidate pair that the first left unconnected.
        """
        posting = F.col("posting")
        anchor = F.col("anchor")
        anchor_pairs = materialize(
            _distinct_pairs(
                self._postings.where(self._may_link(posting, anchor)), posting, anchor
            )
        )
        labels = connected_components(self._links(anchor_pairs).union(self.copies()))
        postings = spill(
            _with_component(self._postings.drop("anchor"), labels, salt="token")
        )
        candidates = self._candidates_across(postings).join(
            anchor_pairs, ["left_id", "right_id"], "anti"
        )
        new_edges = self._links(candidates)
        if measure_size(new_edges).rows:
            labels = connected_components(new_edges.union(labels))
        labeled_docs = _with_component(
            self._sets.select("doc_id", "n_shingles"), labels, salt="n_shingles"
        )
        return labeled_docs.withColumnRenamed("component", "component_id")

    def _may_link(self, left: Column, right: Column) -> Column:
        """Build the length, position and suffix filters. A true match always passes at its first shared token."""
        percent = self._min_percent
        sizes = (left["size"], right["size"])
        remaining_sizes = (
            left["size"] - left["position"],
            right["size"] - right["position"],
        )
        # Counts are stored modulo 256, so their circular distance is still a lower bound on the true difference.
        diffs = (
            left["suffix"][i].cast("int") - right["suffix"][i]
            for i in range(SUFFIX_RANGES)
        )
        min_unmatched = sum_columns(
            F.abs((diff + 128).bitwiseAND(255) - 128) for diff in diffs
        )
        threshold = percent * sum_columns(sizes)
        length_filter = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
        position_filter = (100 + percent) * F.least(*remaining_sizes) >= threshold
        suffix_filter = (100 + percent) * (
            sum_columns(remaining_sizes) - min_unmatched
        ) >= 2 * threshold
        return (
            (left["doc_id"] != right["doc_id"])
            & length_filter
            & position_filter
            & suffix_filter
        )

    def _candidates_across(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs from different components that share a token and pass the filters.

        Each token's largest component appears on only one side of the join, so it is never joined with itself. Both
        sides are split into tiles to mitigate skew from frequent tokens.
        """
        component_counts = postings.groupBy("token", "component").count()
        tokens = component_counts.groupBy("token").agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / self._tile_rows).alias("rows"),
            F.ceil(F.sum("count") / self._tile_rows).alias("columns"),
        )
        postings = lookup_join(
            postings,
            materialize_with_size(tokens.where("rows > 0")),
            "token",
            "inner",
            salt="doc_id",
        )

        def assign_tiles(
            df: DataFrame, salted_col: str, replicated_col: str
        ) -> DataFrame:
            df = df.withColumn(salted_col, F.pmod(F.xxhash64("doc_id"), salted_col))
            return df.withColumn(
                replicated_col,
                F.explode(F.sequence(F.lit(0), F.col(replicated_col) - 1)),
            )

        left = assign_tiles(
            postings.where("component != largest"), "rows", "columns"
        ).alias("l")
        right = assign_tiles(postings, "columns", "rows").alias("r")
        joined = left.join(right.hint("merge"), ["token", "rows", "columns"])
        posting_cols = F.col("l.posting"), F.col("r.posting")
        is_canonical_order = F.expr(
            "r.component = r.largest OR l.component < r.component"
        )
        return _distinct_pairs(
            joined.where(is_canonical_order & self._may_link(*posting_cols)),
            *posting_cols,
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            texts = self._texts.select(
                F.col("doc_id").alias(f"{side}_id"),
                F.col("text").cast("binary").alias(side),
            )
            candidates = candidates.join(texts.hint("merge"), f"{side}_id")
        schema = "left_id long, right_id long, n_common long, n_union long"
        overlaps = candidates.mapInArrow(
            partial(_compare_pairs, self._shingle_words), schema
        )
        return overlaps.where(
            100 * F.col("n_common") >= self._min_percent * F.col("n_union")
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        return materialize_with_size(
            self._verify(candidates).select("left_id", "right_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest id in each :class:`JaccardJoin` component.

    If several rows share that id, one whose text sorts first is kept. All rows with a null id are kept.
    """
    components = (
        JaccardJoin(docs, shingle_words, min_percent, doc_id=doc_id, text=text)
        .components()
        .dropna()
    )
    id_stats = components.groupBy("doc_id").agg(
        F.min("component_id").alias("least"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.where("doc_id != least OR rows > 1"))
    keyed_docs = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    deduplicated = lookup_join(
        keyed_docs, duplicate_ids.select("doc_id"), "doc_id", "anti", salt=f"row.{text}"
    )
    tied_ids = duplicate_ids.where("doc_id = least").select("doc_id")
    if not tied_ids.isEmpty():
        tied_docs = lookup_join(
            keyed_docs, tied_ids, "doc_id", "semi", salt=f"row.{text}"
        )
        deduplicated = deduplicated.union(
            tied_docs.groupBy("doc_id").agg(F.min_by("row", F.struct(f"row.{text}")))
        )
    return deduplicated.select("row.*")


def _build_shared_postings(classes: DataFrame) -> DataFrame:
    """Build the postings of prefix tokens shared by at least two classes, each with its token's ``anchor``.

    The anchor is the posting preceded by the fewest rarer tokens: in a near-duplicate cluster, the least modified text.
    """
    posting = F.struct(
        "position", "doc_id", F.col("n_shingles").alias("size"), "suffix"
    ).alias("posting")
    postings = classes.select("doc_id", "n_shingles", F.inline("prefix")).select(
        "token", "doc_id", posting
    )
    anchors = postings.groupBy("token").agg(
        F.min("posting").alias("anchor"), F.count("*").alias("holders")
    )
    shared_tokens = materialize_with_size(
        anchors.where("holders > 1").drop("holders"), spill
    )
    return lookup_join(postings, shared_tokens, "token", "inner", salt="doc_id")


def _distinct_pairs(df: DataFrame, left: Column, right: Column) -> DataFrame:
    ids = left["doc_id"], right["doc_id"]
    return df.select(
        F.least(*ids).alias("left_id"), F.greatest(*ids).alias("right_id")
    ).distinct()


def _with_component(df: DataFrame, labels: DataFrame, salt: str) -> DataFrame:
    joined = lookup_join(
        df.withColumn("node", F.col("doc_id")), labels, "node", "left", salt=salt
    )
    return joined.select(
        *df.columns, F.coalesce("component", "doc_id").alias("component")
    )


def _build_shingles(text: bytes | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or b"").lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def _compare_pairs(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute shingle intersection and union sizes. Pairs are sorted by right document, so its set is built once."""
    cached_text, right_shingles = None, set()
    for batch in batches:
        intersection_sizes, union_sizes = [], []
        for left, right in zip(batch["left"], batch["right"]):
            if right.as_py() != cached_text:
                cached_text = right.as_py()
                right_shingles = _build_shingles(right.as_py(), size)
            left_shingles = _build_shingles(left.as_py(), size)
            intersection_sizes.append(len(right_shingles & left_shingles))
            union_sizes.append(
                max(
                    len(right_shingles) + len(left_shingles) - intersection_sizes[-1], 1
                )
            )
        counts = {
            "n_common": pa.array(intersection_sizes, pa.int64()),
            "n_union": pa.array(union_sizes, pa.int64()),
        }
        yield pa.record_batch(
            {"left_id": batch["left_id"], "right_id": batch["right_id"]} | counts
        )
