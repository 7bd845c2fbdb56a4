from __future__ import annotations

import re
from pathlib import Path

from tests.support.rows import append_parquet_file, names
from tests.support.story import BATCHES, THREE_CLAUSE_VERSIONS


def test_readme_example_runs(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    append_parquet_file(tmp_path / "landed/customers", BATCHES[0])
    exec(example.replace('"/lake/', f'"{tmp_path}/'), {})
    assert names(spark.table("crm.customers")) == THREE_CLAUSE_VERSIONS[0]
