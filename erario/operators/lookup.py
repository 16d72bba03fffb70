"""Look up budgeted, accrued and paid amounts by place and spend type.

The lookup reads all stored rows, so a revised line appears once per version while identical reloads
are deduplicated. A place that exists at both levels of government returns rows for both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.frames import extend, project, summarize
from erario.operators.skew import Lookup
from erario.schemas import LOOKUP_YEARS

SQL_FUNCTION_NAME = "place_spending"

_RESULT_COLUMNS = {
    "ano_eje": "anio",
    "tipo_gobierno": "nivel_gobierno",
    "code": "codigo",
    "descr": "descri",
    "tip_act_proy": "try_cast(acti_proy AS INT)",
    "pim": "pim",
    "dev": "devengado",
    "gir": "girado",
}
_ARGUMENT_COLUMNS = ["ubigeo", "tipo_gasto"]
CALLS_PER_SALT_BUCKET = 1_000


def place_spending(
    facts: DataFrame,
    ubigeo: str | None,
    spend_type: str | None,
    years: range = LOOKUP_YEARS,
) -> DataFrame:
    """Return distinct rows for a place and spend type, latest year first. A null argument matches nothing."""
    matching = facts.where(_year_range_predicate(years)).where(
        (F.col("ubigeo") == ubigeo) & (F.col("tipo_gasto") == spend_type)
    )
    return project(matching, **_RESULT_COLUMNS).distinct().orderBy(F.desc("ano_eje"))


def register_sql_function(
    facts: DataFrame, name: str = SQL_FUNCTION_NAME, years: range = LOOKUP_YEARS
) -> None:
    """Offer the lookup as a table function: ``SELECT * FROM place_spending('0731', 'c')``.

    Spark inlines the body, so both arguments are pushed down to the scan. It also works after
    ``LATERAL``.
    """
    view = f"{name}_facts"
    facts.createOrReplaceTempView(view)
    columns = ", ".join(
        f"{expression} AS {column}" for column, expression in _RESULT_COLUMNS.items()
    )
    facts.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(codigo_ubigeo STRING, cp STRING)
        RETURNS TABLE
        RETURN SELECT DISTINCT {columns}
            FROM {view}
            WHERE {_year_range_predicate(years)} AND ubigeo = codigo_ubigeo AND tipo_gasto = cp
    """)


def resolve_calls(
    facts: DataFrame,
    calls: DataFrame,
    years: range = LOOKUP_YEARS,
    calls_per_share: int = CALLS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return the lookup results for every call, evaluating each distinct argument pair once.

    A hot key has both many calls and many result rows. Its calls are salted into buckets (``share``)
    and its results are replicated per bucket and repartitioned, so no single task computes their
    full cross product.
    """
    keyed_calls = project(calls, "call_id", ubigeo="codigo_ubigeo", tipo_gasto="cp")
    bucket_counts = Lookup.of(
        summarize(
            keyed_calls,
            _ARGUMENT_COLUMNS,
            n_shares=f"count(*) div {calls_per_share:d} + 1",
        ),
        _ARGUMENT_COLUMNS,
    )
    salted_calls = extend(
        bucket_counts.join(keyed_calls, spread_by="call_id"),
        share="pmod(xxhash64(call_id), n_shares)",
    )

    matching = bucket_counts.join(
        facts.where(_year_range_predicate(years)), spread_by="id"
    )
    results = project(
        matching, *_ARGUMENT_COLUMNS, "n_shares", **_RESULT_COLUMNS
    ).distinct()
    replicated = extend(results, share="explode(sequence(0, n_shares - 1))").drop(
        "n_shares"
    )
    repartitioned = replicated.repartition(
        facts.sparkSession.sparkContext.defaultParallelism, *replicated.columns
    )
    joined = Lookup.of(salted_calls, [*_ARGUMENT_COLUMNS, "share"]).join(
        repartitioned, spread_by=", ".join(_RESULT_COLUMNS)
    )
    return joined.selectExpr("call_id", *_RESULT_COLUMNS)


def find_unmatched_calls(
    facts: DataFrame, calls: DataFrame, years: range = LOOKUP_YEARS
) -> DataFrame:
    """Return the calls that match no rows, with the reason for each.

    A call is ``mistyped`` if it matches after normalization (trimming spaces, restoring a missing leading
    zero and lowercasing the spend type); the normalized arguments are then suggested. Otherwise the
    reason is ``null_argument``, ``unknown_spend_type``, or ``no_figures`` if the place has no matching data.
    """
    available_keys = Lookup.computed(
        extend(
            facts.where(_year_range_predicate(years))
            .select(*_ARGUMENT_COLUMNS)
            .distinct(),
            found="true",
        ),
        _ARGUMENT_COLUMNS,
    )
    unmatched = available_keys.join(
        extend(calls, ubigeo="codigo_ubigeo", tipo_gasto="cp"),
        spread_by="call_id",
        how="anti",
    )
    normalized = extend(
        unmatched,
        ubigeo="concat(repeat('0', length(trim(ubigeo)) % 2), trim(ubigeo))",
        tipo_gasto="lower(trim(cp))",
    )
    return project(
        available_keys.join(normalized, spread_by="call_id", how="left"),
        *calls.columns,
        reason="""CASE
            WHEN found THEN 'mistyped'
            WHEN codigo_ubigeo IS NULL OR cp IS NULL THEN 'null_argument'
            WHEN tipo_gasto NOT IN ('c', 'f') THEN 'unknown_spend_type'
            ELSE 'no_figures' END""",
        suggested_ubigeo="if(found, ubigeo, NULL)",
        suggested_cp="if(found, tipo_gasto, NULL)",
    )


def _year_range_predicate(years: range) -> str:
    return f"anio BETWEEN {min(years):d} AND {max(years):d}"
