"""Document fingerprints that keep every shingle hash below a fixed fraction (FracMinHash: Irber et al. 2022).

Whether a shingle is kept depends on its hash alone, so all texts are sampled alike and a sketch grows with its text.
Unlike sketches of a fixed size, that of a page can therefore be looked for in that of a book, and sketches merge by
union. Everything here is a built-in expression.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.texts import words
from tillbook.operators.joins import lookup_join

_HASH_SPACE_SIZE = 1 << 63


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once even if `use` reads it inside a lambda."""
    return transform(array(value), lambda computed: use(computed))[0]


@dataclass(frozen=True)
class Sketcher:
    """Keeps one in `scale` of the distinct shingles of `shingle_words` words, as a sorted list of 63-bit hashes.

    A text of fewer words is one shingle. One that is too short to have a hash below the threshold keeps its least
    hash instead, so that short texts are not all alike. Only a text without words, or null, has the empty sketch.
    """

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self):
        if self.shingle_words < 1 or self.scale < 1:
            raise ValueError(
                "a shingle has at least one word, and the scale is at least 1"
            )

    @property
    def highest_hash(self) -> int:
        return _HASH_SPACE_SIZE // self.scale - 1

    def sketch(self, text: Column | str) -> Column:
        def hashes(found: Column) -> Column:
            def at(start: Column) -> Column:
                shingle = (
                    get(found, start + step) for step in range(self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(*shingle), 1)

            starts = sequence(
                lit(0), greatest(F.size(found) - self.shingle_words, lit(0))
            )
            return when(F.size(found) > 0, transform(starts, at)).otherwise(array())

        return self.thin(_evaluate_once(words(text), hashes))

    def thin(self, hashes: Column) -> Column:
        """The sketch of a list of hashes. Given a sketch of a smaller scale, this gives that of the own scale."""

        def keep(listed: Column) -> Column:
            below = F.filter(listed, lambda value: value <= self.highest_hash)
            return when(
                array_min(listed) > self.highest_hash, array(array_min(listed))
            ).otherwise(below)

        return sort_array(array_distinct(_evaluate_once(hashes, keep)))

    def merge(self, *sketches: Column | str) -> Column:
        """The sketch of all the shingles of several texts."""
        return self.thin(concat(*sketches))

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """The estimated share of one text's shingles that another has. The empty sketch lies only in itself."""
        shared = try_divide(F.size(array_intersect(part, whole)), F.size(part))
        return coalesce(shared, (F.size(whole) == 0).cast("double"))

    def containment_interval(
        self, part: Column | str, whole: Column | str, confidence: float = 0.95
    ) -> Column:
        """The `low` and `high` end of Wilson's interval around the `containment`, which narrows as `part` grows.

        Only hashes below the threshold are evidence. A text without any has a containment of 0 even in a book that
        quotes it, and an interval from 0 to 1. At scale 1 nothing is left to chance, and the interval is a point.
        """

        def interval(sampled: Column) -> Column:
            size = F.size(sampled)
            shared = F.size(array_intersect(sampled, whole))
            # Sampling without replacement leaves only this share of the variance.
            z_squared = NormalDist().inv_cdf((1 + confidence) / 2) ** 2 * (
                1 - 1 / self.scale
            )
            centre = shared + z_squared / 2
            reach = sqrt(
                z_squared * (shared * (1 - try_divide(shared, size)) + z_squared / 4)
            )
            low = when(shared > 0, (centre - reach) / (size + z_squared)).otherwise(0.0)
            high = when(shared < size, (centre + reach) / (size + z_squared)).otherwise(
                1.0
            )
            return struct(low.alias("low"), high.alias("high"))

        return _evaluate_once(
            F.filter(part, lambda value: value <= self.highest_hash), interval
        )

    def resemblance(self, one: Column | str, other: Column | str) -> Column:
        """The estimated share of two texts' shingles that both have; 1 if neither has any."""
        return self.containment(self.merge(one, other), array_intersect(one, other))


def sketch_to_hex(sketch: Column | str) -> Column:
    """A sketch as text: 16 lower-case hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_documents(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add the `sketch` of each row's whole `text`, without a shuffle.

    Every row gives one row, whatever its id, and equal texts get equal sketches. Null and empty texts get the empty
    one. A very long text is sketched like any other; its words must fit an executor's heap. No rows give no rows.
    """
    return docs.withColumn("sketch", sketcher.sketch("text"))


def compare_texts(
    docs: DataFrame, others: Sequence[str], sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """`sketch_documents`, and how each `text` compares with the texts in the columns `others` of its row.

    For a column `x` this adds `x_sketch`, `in_x`, the containment of `text` in it, and `like_x`, their resemblance.
    """
    sketched = sketch_documents(docs, sketcher).withColumns(
        {f"{x}_sketch": sketcher.sketch(x) for x in others}
    )
    measures = {"in": sketcher.containment, "like": sketcher.resemblance}
    return sketched.withColumns(
        {
            f"{name}_{x}": measure("sketch", f"{x}_sketch")
            for x in others
            for name, measure in measures.items()
        }
    )


def build_corpus_sketch(
    sketched: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """The merged sketch of any number of documents, as one row per `hash`. Two of these merge by distinct union."""
    hashes = sketched.select(explode("sketch").alias("hash"))
    return hashes.where(col("hash") <= sketcher.highest_hash).distinct()


def containment_in_corpus(
    sketched: DataFrame, corpus: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Per `doc_id`: its `sampled` hashes, and as `containment` the share of them that a `corpus_sketch` has.

    That is null for a text too short to be sampled. Rows that share an id, the null id included, are pooled.
    """
    sampled = F.filter("sketch", lambda value: value <= sketcher.highest_hash)
    hashes = sketched.select("doc_id", explode_outer(sampled).alias("hash"))
    found = lookup_join(
        hashes, corpus.select("hash", lit(True).alias("found")), ["hash"], "left"
    )
    share = try_divide(count("found"), count("hash"))
    return found.groupBy("doc_id").agg(
        count("hash").alias("sampled"), share.alias("containment")
    )
