"""K-means clustering of annual budgets by the share allocated to each function."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.facts import BY_FUNCTION_FILTER, get_current_figures
from erario.operators.frames import extend, project, summarize
from erario.operators.ordered import POSITION, OrderedGroups
from erario.operators.skew import Lookup
from erario.schemas import GOVERNMENT_YEAR_KEY
from erario.sources.scratch import materialize, scratch_space
from erario.sources.tables import replace_table


def cluster_budgets(
    facts: DataFrame, means_path: str, k: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each government-year to one of ``k`` clusters and compute its distance to the centroid.

    The mean share per cluster and function is written to ``means_path``.
    """
    valid_facts = get_current_figures(facts).where(
        f"{BY_FUNCTION_FILTER} AND codigo IS NOT NULL AND pim > 0"
    )
    budget_lines = materialize(
        project(valid_facts, *GOVERNMENT_YEAR_KEY, "codigo", pim="double(pim)"),
        "function-budgets",
    )
    assignments = _assign_clusters(budget_lines, k, seed)
    shares = extend(
        assignments.join(budget_lines, spread_by="codigo"), share="pim / budget"
    )

    # Both broadcast tables have only one row per cluster.
    cluster_sizes = F.broadcast(
        summarize(assignments.entries, ["cluster"], n_budgets="count(*)")
    )
    share_sums = summarize(shares, ["cluster", "codigo"], share_sum="sum(share)").join(
        cluster_sizes, "cluster"
    )
    centroids = replace_table(
        project(share_sums, "cluster", "codigo", mean_share="share_sum / n_budgets"),
        means_path,
    )
    squared_norms = F.broadcast(
        summarize(centroids, ["cluster"], mean_square="sum(mean_share * mean_share)")
    )

    # |x - m|^2 = |m|^2 + sum of x * (x - 2m), so only the codes present in a budget need to be joined.
    distance_terms = summarize(
        Lookup.of(centroids, ["cluster", "codigo"]).join(
            shares, spread_by="ubigeo, anio"
        ),
        [*GOVERNMENT_YEAR_KEY, "cluster"],
        own_terms="sum(share * (share - 2 * mean_share))",
    )
    distance_expr = "sqrt(greatest(0D, mean_square + own_terms))"
    return project(
        distance_terms.join(squared_norms, "cluster"),
        *GOVERNMENT_YEAR_KEY,
        "cluster",
        distance=distance_expr,
    )


def _assign_clusters(budget_lines: DataFrame, k: int, seed: int) -> Lookup:
    """Fit k-means and return a lookup of the ``cluster`` and total ``budget`` of each government-year."""
    if budget_lines.isEmpty():
        return Lookup.of(
            project(budget_lines, *GOVERNMENT_YEAR_KEY, budget="pim", cluster="0"),
            GOVERNMENT_YEAR_KEY,
        )
    spark = budget_lines.sparkSession
    vectors = _build_feature_vectors(budget_lines)
    with scratch_space(spark, "points") as path:
        vectors.sortWithinPartitions(*GOVERNMENT_YEAR_KEY).write.parquet(path)
        training_data = spark.read.schema(
            vectors.drop("features").schema.add("features", VectorUDT())
        ).parquet(path)
        # The block solver fails on fewer than k distinct points.
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=3,
            maxIter=60,
            tol=1e-3,
            solver="row",
            predictionCol="cluster",
        )
        return Lookup.computed(
            kmeans.fit(training_data).transform(training_data).drop("features"),
            GOVERNMENT_YEAR_KEY,
        )


def _build_feature_vectors(budget_lines: DataFrame) -> DataFrame:
    """Return each government-year's ``budget`` and its shares as ``features``, a sparse vector in its Parquet layout.

    Every code used by at least two budgets gets a dimension. Codes unique to a budget are collapsed into one
    dimension for that budget, which preserves all distances and keeps vectors small even with many malformed codes.
    """
    shared_codes = summarize(budget_lines, ["codigo"], is_shared="count(*) > 1").where(
        "is_shared"
    )
    flagged_lines = Lookup.computed(shared_codes, ["codigo"]).join(
        budget_lines, spread_by="ubigeo, anio", how="left"
    )
    budget_key_expr = f"to_json(struct({', '.join(GOVERNMENT_YEAR_KEY)}))"
    vector_entries = summarize(
        extend(
            flagged_lines,
            axis=f"if(is_shared, concat('code ', codigo), {budget_key_expr})",
        ),
        [*GOVERNMENT_YEAR_KEY, "axis"],
        pim="sum(pim)",
        extent="sqrt(sum(pim * pim))",
    )
    vector_entries = materialize(vector_entries, "point-entries")
    dimensions = OrderedGroups.cut_all(
        project(vector_entries, "axis", space="0").distinct(), ["space"], ["axis"]
    )
    feature_indices = project(
        dimensions.calculate(position=POSITION).rows, "axis", index="int(position - 1)"
    )
    budgets = summarize(
        Lookup.computed(feature_indices, ["axis"]).join(
            vector_entries, spread_by="ubigeo, anio"
        ),
        GOVERNMENT_YEAR_KEY,
        budget="sum(pim)",
        entries="sort_array(collect_list(struct(index, extent)))",
    )
    shares_expr = "transform(entries, entry -> entry.extent / budget)"
    vector_expr = f"named_struct('type', 0Y, 'size', {dimensions.rows.count()}, 'indices', entries.index, 'values', {shares_expr})"
    return project(budgets, *GOVERNMENT_YEAR_KEY, "budget", features=vector_expr)
