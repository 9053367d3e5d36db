"""Test that generated code for the dot product stays within the JVM's JIT method size limit."""

import re

from foresift.functions.numeric import dot
from foresift.sources.storage import materialize

JIT_METHOD_BYTES = 8000


def test_long_dot_product_stays_within_jit_method_size_limit(spark, capsys):
    vectors_df = materialize(
        spark.range(2).selectExpr("CAST(sequence(id, id + 49) AS array<double>) AS a")
    )
    products_df = vectors_df.filter("size(a) > 0").select(dot("a", "a", 50))
    assert sorted(products_df.collect()) == [
        (sum(n * n for n in range(start, start + 50)),) for start in (0, 1)
    ]
    products_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_BYTES
    )
