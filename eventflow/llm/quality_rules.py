"""Quality rules: text statistics, fixed limits, and robust multivariate outliers per language and source.

The statistics of a document form a vector. For every cell of documents with the same language
and source, a minimum-covariance-determinant estimate finds the centre and spread of the regular
majority; documents far from it by Mahalanobis distance are rejected. Only DataFrame and SQL
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table

# The vector: log of the mean word length, and roots of three shares. The second figure is the least
# standard deviation taken for it, so that a statistic which is 0 almost everywhere rejects no one
# for a single symbol or repeated phrase.
VECTOR = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
    "lines": ("sqrt(n_dup_lines / n_words)", 0.05),
}
NAMES = list(VECTOR)
PAIRS = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[:i + 1]]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    Words of a three-word window that occurs at least twice count as repeated. Windows are found by
    sorting numbers whose upper bits hash the window and whose lower bits hold its position.
    """
    counted = (
        docs.withColumn("_text", F.expr("coalesce(text, '')"))
        .withColumn("_words", F.expr(r"filter(split(_text, '[ \\t-\\r]+'), w -> w != '')"))
        .withColumn("_lines", F.expr(r"filter(split(_text, '\\n'), l -> l rlike '[^ \\t-\\r]')"))
        .withColumn("n_words", F.expr("cast(size(_words) as bigint)"))
        .withColumn("_bits", F.expr("length(bin(n_words))"))
        .withColumn("_windows", F.expr("""
            sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) ->
                shiftleft(xxhash64(w, get(_words, i + 1), get(_words, i + 2)), _bits) + i))"""))
        .withColumn("_repeated", F.expr("""
            sort_array(transform(
                filter(_windows, (x, i) -> shiftright(x, _bits) = shiftright(get(_windows, i - 1), _bits)
                                        or shiftright(x, _bits) = shiftright(get(_windows, i + 1), _bits)),
                x -> x & (shiftleft(1L, _bits) - 1)))""")))
    own = {
        "n_words": "n_words",
        "word_chars": "aggregate(_words, 0L, (a, w) -> a + length(w))",
        "n_symbols": "cast(length(regexp_replace(_text, '[^#*$%&|<>]+', '')) as bigint)",
        "n_dup_lines": "cast(size(_lines) - size(array_distinct(_lines)) as bigint)",
        "n_repeat_words": "aggregate(transform(_repeated, (p, i) -> "
                          "least(3L, coalesce(p - get(_repeated, i - 1), 3L))), 0L, (a, n) -> a + n)",
    }
    return counted.select(*(c for c in docs.columns if c not in own),
                          *(F.expr(e).alias(name) for name, e in own.items()))


def _estimates(sums: DataFrame) -> DataFrame:
    """Centre and triangular spread of each cell and start, from the counts, sums and sums of products of its rows."""
    mean = {a: F.col(f"s_{a}") / F.col("rows") for a in NAMES}
    spread = {(a, b): F.col(f"s_{a}_{b}") / F.col("rows") - mean[a] * mean[b] for a, b in PAIRS}
    for a in NAMES:
        spread[a, a] = F.greatest(spread[a, a], F.lit(0.0)) + F.lit(VECTOR[a][1] ** 2)
    return _triangles(sums.select("cell", "start", *(m.alias(f"m_{a}") for a, m in mean.items()),
                                  *(c.alias(f"v_{a}_{b}") for (a, b), c in spread.items())))


def _triangles(table: DataFrame) -> DataFrame:
    """``table`` with the covariances v_* replaced by their triangular roots l_*."""
    rest = [c for c in table.columns if not c.startswith("v_")]
    low: dict[tuple[str, str], Column] = {}
    for i, a in enumerate(NAMES):  # one projection per row of the triangle keeps the expressions short
        low = {k: F.col(f"l_{k[0]}_{k[1]}") for k in low}
        low_row = _cholesky_row(a, i, low)
        table = table.withColumns({f"l_{a}_{b}": c for (a, b), c in low_row.items()})
        low |= low_row
    return table.select(*rest, *(f"l_{a}_{b}" for a, b in PAIRS))


def _cholesky_row(a: str, i: int, low: dict[tuple[str, str], Column]) -> dict[tuple[str, str], Column]:
    row: dict[tuple[str, str], Column] = {}
    for j, b in enumerate(NAMES[:i + 1]):
        rest = F.col(f"v_{a}_{b}")
        for c in NAMES[:j]:
            rest = rest - row[a, c] * (row if a == b else low)[b, c]
        row[a, b] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if a == b else rest / low[b, b]
    return row


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the triangle."""
    solved: dict[str, Column] = {}
    for a in NAMES:
        rest = F.col(a) - F.col(f"m_{a}")
        for b in solved:
            rest = rest - F.col(f"l_{a}_{b}") * solved[b]
        solved[a] = rest / F.col(f"l_{a}_{a}")
    return sum((z * z for z in solved.values()), F.lit(0.0))


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *(F.sum(a).alias(f"s_{a}") for a in NAMES),
        *(F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for a, b in PAIRS))


def _starts(vectors: DataFrame) -> DataFrame:
    """Three first estimates of each cell: from its rows as they are, and from two views that bound what a row can do.

    Figures are measured from the cell's medians in units of the median deviation. One view flattens each
    figure on its own, the other pulls whole vectors into the unit sphere.
    """
    # written before the join, so that Spark can split the rows of a very large cell
    middle = materialize(
        vectors.groupBy("cell").agg(*(F.percentile_approx(a, 0.5).alias(f"c_{a}") for a in NAMES)), "middles")
    middles = [f"c_{a}" for a in NAMES]
    units = vectors.join(middle, "cell").groupBy("cell", *middles).agg(*(
        F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(a) - F.col(f"c_{a}")), 0.5), F.lit(VECTOR[a][1])).alias(f"u_{a}")
        for a in NAMES))
    far = {a: (F.col(a) - F.col(f"c_{a}")) / F.col(f"u_{a}") for a in NAMES}
    length = F.greatest(F.sqrt(sum((z * z for z in far.values()), F.lit(0.0))), F.lit(1.0))
    views = [{a: F.col(a) for a in NAMES},
             {a: F.col(f"c_{a}") + F.col(f"u_{a}") * F.tanh(z) for a, z in far.items()},
             {a: F.col(f"c_{a}") + F.col(f"u_{a}") * z / length for a, z in far.items()}]
    rows = vectors.join(materialize(units, "units"), "cell").select("cell", F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), *(c.alias(a) for a, c in view.items())) for i, view in enumerate(views)))).alias("view"))
    return _estimates(_sums(rows.select("cell", "view.*"), "cell", "start"))


def mcd_estimates(vectors: DataFrame, majority: float = 0.5, steps: int = 6) -> DataFrame:
    """Minimum-covariance-determinant centre and spread of each ``cell`` of ``vectors``.

    From each of several starts, repeats the concentration step: keep the share ``majority`` of the
    cell's rows that lie nearest to the last estimate, and estimate again from those. Of the results, the
    one with the least determinant stays. Small cells keep some rows more, so that the rows kept span all
    figures. The nearest rows are found from sums per fine step of the distance, so each round is one
    aggregation whose groups are small however many rows a cell has; of the last step, each row counts in part.
    """
    found = materialize(_starts(vectors), "mcd")
    for _ in range(steps):
        step = F.floor(F.log2(_distance() + 1e-6) * 16).cast("int")
        near = _sums(vectors.join(found, "cell").withColumn("step", step), "cell", "start", "step")
        own = Window.partitionBy("cell", "start")
        total = F.sum("rows").over(own)
        wanted = F.greatest(majority * total, F.least(total, (total + len(NAMES) + 1) / 2))
        room = wanted - (F.sum("rows").over(own.orderBy("step")) - F.col("rows"))
        near = near.withColumn("part", F.least(room / F.col("rows"), F.lit(1.0))).where("part > 0")
        sums = near.groupBy("cell", "start").agg(*(F.sum(F.col(c) * F.col("part")).alias(c) for c in near.columns
                                                   if c == "rows" or c.startswith("s_")))
        found = materialize(_estimates(sums), "mcd")
    size = sum((F.log(f"l_{a}_{a}") for a in NAMES), F.lit(0.0))
    best = found.groupBy("cell").agg(F.min(F.struct(size.alias("size"), *found.columns[1:])).alias("best"))
    return best.select("cell", *(f"best.{c}" for c in found.columns[2:]))


def blend(own: DataFrame, wider: DataFrame, own_weight: Column) -> DataFrame:
    """The estimates ``own`` (cell, wider_cell, rows, m_*, l_*), each mixed with that of its wider cell.

    The result is the centre and spread of a mixture that holds ``own_weight`` of the one and the rest of the other.
    """
    def covariance(side: str, a: str, b: str) -> Column:
        shared = NAMES[:NAMES.index(b) + 1]
        return sum((F.col(f"{side}.l_{a}_{c}") * F.col(f"{side}.l_{b}_{c}") for c in shared), F.lit(0.0))

    joined = own.withColumn("w", own_weight).alias("o").join(
        wider.alias("x"), F.col("o.wider_cell") == F.col("x.cell"))
    w, apart = F.col("o.w"), {a: F.col(f"o.m_{a}") - F.col(f"x.m_{a}") for a in NAMES}
    return _triangles(joined.select(
        "o.cell", *((w * F.col(f"o.m_{a}") + (1 - w) * F.col(f"x.m_{a}")).alias(f"m_{a}") for a in NAMES),
        *((w * covariance("o", a, b) + (1 - w) * covariance("x", a, b) + w * (1 - w) * apart[a] * apart[b])
          .alias(f"v_{a}_{b}") for a, b in PAIRS)))


def apply_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                own_rows: int = 20, max_distance: float = 36.0) -> DataFrame:
    """doc_id, lang, source, the text statistics, base_failed, distance and kept for every document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of them
    repeated. Others are kept if their squared distance is at most ``max_distance``. Only texts that
    pass the base rules shape the estimates. The estimate of a language and source is blended with that of the
    language, and this with that of all texts. Its own part grows steadily with its rows: some ``own_rows`` texts
    that are alike suffice to be regular wherever they lie, while a few are judged by the wider estimate. Null
    languages and sources form cells of their own. A null or empty text has no words and fails.
    """
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    language = F.coalesce("lang", F.lit("\0"))
    stats = materialize(stats.withColumns({
        "base_failed": failed, "language": F.xxhash64(F.lit(1), language),
        "cell": F.xxhash64(F.lit(2), language, F.coalesce("source", F.lit("\0")))}), "stats")
    vectors = stats.withColumns({name: F.when(~F.col("base_failed"), F.expr(e)) for name, (e, _) in VECTOR.items()})
    regular = vectors.where(~F.col("base_failed"))
    everything = F.lit(0).cast("long")
    levels = F.array(*(F.struct(F.lit(i).alias("level"), cell.alias("cell"), wider.alias("wider_cell")) for i, (cell, wider) in
                       enumerate([(everything, everything), (F.col("language"), everything), (F.col("cell"), F.col("language"))])))
    placed = regular.select(F.explode(levels).alias("at"), *NAMES).select("at.*", *NAMES)
    rows = placed.groupBy("level", "cell", "wider_cell").agg(F.count(F.lit(1)).alias("rows"))
    found = materialize(mcd_estimates(placed.select("cell", *NAMES)).join(rows, "cell"), "estimates")
    # weighed so, the centre of a cell of own_rows texts is at most max_distance from the blended centre
    own_weight = F.pow("rows", F.lit(2)) / (F.pow("rows", F.lit(2)) + max_distance * own_rows ** 2)
    languages = blend(found.where("level = 1"), found.where("level = 0"), own_weight)
    cells = materialize(blend(found.where("level = 2"), languages, own_weight), "estimates")
    judged = vectors.join(cells, "cell", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "distance", "lang", "source")


def documents_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its statistics and whether the rules keep it."""
    return apply_rules(read_table(spark, base_dir, "documents"))
