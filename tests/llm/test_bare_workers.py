"""Operators run where the workers have no copy of the package."""

import os
import subprocess
import sys

SCRIPT = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from rareclass.session import build_session
scratch = tempfile.mkdtemp(prefix="rareclass-bare-")
spark = build_session("local[2]", extra={"rareclass.output.dir": scratch, "spark.checkpoint.dir": scratch, "spark.sql.warehouse.dir": scratch})

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("rareclass") is not None))

assert spark.range(1).mapInPandas(importable, "id long").first().id == 0
from rareclass.llm import queries
for query in (queries.language_model_scores, queries.document_quality, queries.approximate_neighbours, queries.nearest_vectors,
              queries.document_languages, queries.token_file_contents, queries.near_duplicate_groups, queries.document_toxicity):
    assert query(spark, sys.argv[2]).count() > 0, query
print("all ran")
"""


def test_workers_need_no_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, root, os.path.join(env["TEST_DATA_DIR"], "sf0.001")],
                         cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "all ran" in run.stdout, run.stderr[-3000:]
