"""Format-preserving pseudonymization of personally identifiable information (PII).

A pseudonym is a keyed Feistel permutation of the value within its format. The mapping is therefore one-to-one and
consistent across documents and runs, with no lookup table and no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.documents import TEXT
from erario.llm.kernels.batches import collect_texts
from erario.llm.kernels.feistel import FormatPreservingCipher
from erario.llm.kernels.personal_data import (
    PII_KINDS,
    PII_PREFILTER_PATTERN,
    PiiReplacer,
)

MIN_KEY_BYTES = 16


def pseudonymize(docs: DataFrame, key: bytes, day_first: bool = True) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add ``n_replaced`` and a count per PII type, such as ``n_email``.

    Covers email addresses, IBANs, payment cards, IPv4 addresses, social security numbers, dates from 1900 to 2099 and
    phone numbers. Values that fail checksum, range or calendar validation are left unchanged, and pseudonyms pass the
    same validation. ``day_first`` controls how ambiguous dates such as 03/04/2020 are parsed. Anyone with the key can
    recover the original values.

    Text length is preserved, and null text stays null with counts of 0. The result depends only on the text, so
    duplicate rows get the same result and ids may be null.
    """
    return _replace_pii(docs, key, day_first, direction=1)


def depseudonymize(docs: DataFrame, key: bytes, day_first: bool = True) -> DataFrame:
    """Reverse ``pseudonymize``, given the same ``key`` and ``day_first``."""
    return _replace_pii(docs, key, day_first, direction=-1)


def _replace_pii(
    docs: DataFrame, key: bytes, day_first: bool, direction: int
) -> DataFrame:
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")

    @F.arrow_udf(
        f"rewritten BINARY, {', '.join(f'{kind} BIGINT' for kind in PII_KINDS)}"
    )
    def replace_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Replace and count PII values. Only texts that match the prefilter are sent back to the JVM."""
        replacer = PiiReplacer(FormatPreservingCipher(key, direction), day_first)
        for batch in batches:
            rewritten = [None] * len(batch)
            counts = np.zeros((len(PII_KINDS), len(batch)), np.int64)
            candidate_indices = pc.indices_nonzero(
                pc.match_substring_regex(batch, PII_PREFILTER_PATTERN)
            )
            for index, text in zip(
                candidate_indices.to_pylist(),
                collect_texts(batch.take(candidate_indices)),
            ):
                rewritten[index], counts_by_kind = replacer.rewrite(text)
                counts[:, index] = [counts_by_kind[kind] for kind in PII_KINDS]
            yield pa.StructArray.from_arrays(
                [pa.array(rewritten, pa.binary()), *counts], ["rewritten", *PII_KINDS]
            )

    with_replacements = docs.withColumn(
        "n_replaced", replace_values(F.expr(f"CAST({TEXT} AS BINARY)"))
    )
    count_cols = {f"n_{kind}": F.col("n_replaced")[kind] for kind in PII_KINDS}
    text_col = F.expr(f"coalesce(CAST(n_replaced.rewritten AS STRING), {TEXT})")
    return with_replacements.withColumns(
        {"text": text_col, "n_replaced": sum(count_cols.values()), **count_cols}
    )
