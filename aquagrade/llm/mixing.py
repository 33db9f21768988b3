"""Source mixing to target weights by Poisson resampling, using only built-in Spark functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from aquagrade.llm.frames import store, deterministic_uniform, text_or_empty
from aquagrade.operators.relational import with_sql_columns, null_safe_join
from aquagrade.session import get_shuffle_partitions

_COPIES_PER_RUN = 16


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, in random global order.

    The Poisson mean is the source's rate from `repetition_rates`. Copies are numbered from 1 in
    `copy_no` and sorted by `shuffle_key`. Both depend only on the rate, seed, id and text, so the
    result is deterministic across reruns and task retries, and duplicate rows are sampled
    identically. Copies of rows with the same id and text tie on the sort key, so they are adjacent
    in unspecified order.
    """
    spark = docs.sparkSession
    rates = repetition_rates(docs, weights, exponent=exponent, epochs=epochs)
    row_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    # Use positional aliases instead of a struct, which Spark fails to prune below two explodes.
    aliases = {f"c{i}": name for i, name in enumerate(docs.columns)}
    rows = docs.select("*", "source", row_hash).toDF(*aliases, "source", "identity")
    with_rates = null_safe_join(rows, rates.select("source", "rate"), ["source"])
    sampled = with_rates.withColumn(
        "copies", poisson_quantile(deterministic_uniform("identity"), col("rate"))
    )

    n_partitions = get_shuffle_partitions(spark)
    run_starts = f"if(copies > 0, sequence(1, copies, {_COPIES_PER_RUN}), NULL)"
    runs = with_sql_columns(sampled, run=f"explode({run_starts})")
    if not rates.filter(col("rate") > _COPIES_PER_RUN).isEmpty():
        # Avoid skew: the few tasks reading a small, heavily upsampled source would write all its copies.
        runs = runs.repartition(n_partitions, "identity", "run")
    copies = with_sql_columns(
        runs,
        copy_no=f"explode(sequence(run, least(run + {_COPIES_PER_RUN - 1}, copies)))",
    ).withColumn("shuffle_key", deterministic_uniform("identity", "copy_no"))

    # The keys are uniform, so equal-width range partitions give a global sort without a sampling pass.
    partition_id = floor(col("shuffle_key") * n_partitions).cast("int")
    added_cols = ("copy_no", "shuffle_key")
    input_cols = [
        col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() not in added_cols
    ]
    mixed = copies.select(*input_cols, *added_cols).repartitionById(
        n_partitions, partition_id
    )
    return mixed.sortWithinPartitions("shuffle_key")


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the text size `n_bytes`, target mixture `share` and sampling `rate` of each `source`.

    The expected size of the mixture is `epochs` times the input bytes. Shares are proportional to
    `weights`, with missing sources weighted 0. Without `weights`, they are proportional to
    `n_bytes ** exponent`, which upsamples small sources. Null is treated as a single source.
    A source with no text has a share and rate of 0.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("epochs and weights must not be negative")
    sources = docs.groupBy("source").agg(
        F.sum(octet_length(text_or_empty())).alias("n_bytes")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("n_bytes", lit(exponent)))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        sources = null_safe_join(sources, weights_df, ["source"])
    sources = store(
        with_sql_columns(sources, weight="if(n_bytes > 0, coalesce(weight, 0), 0)")
    )

    total_bytes, total_weight = sources.agg(F.sum("n_bytes"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_bytes or 0)) / greatest("n_bytes", lit(1))
    return sources.select("source", "n_bytes", share.alias("share"), rate.alias("rate"))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least `probability`.

    Probability masses are computed relative to that of a count far below the mean, because
    exp(-mean) underflows. The mass in the truncated tails is negligible at double precision.
    """
    half_width = 9 * sqrt(mean) + 12
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width))

    def accumulate_cdf(target: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            cumulative = acc["reached"] + acc["mass"]
            return struct(
                (acc["mass"] * mean / (count + 1)).alias("mass"),
                cumulative.alias("reached"),
                acc["target"].alias("target"),
                (acc["quantile"] + (cumulative < acc["target"]).cast("long")).alias(
                    "quantile"
                ),
            )

        initial = struct(
            lit(1.0).alias("mass"),
            lit(0.0).alias("reached"),
            target.alias("target"),
            min_count.alias("quantile"),
        )
        return aggregate(counts, initial, step)

    return accumulate_cdf(probability * accumulate_cdf(lit(0.0))["reached"])["quantile"]
