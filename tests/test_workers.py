"""Jobs that train networks run on workers that cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys, tempfile
from pyspark.sql import SparkSession
sys.path.append(sys.argv[1])  # for this process only, not for its workers
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())

def found(batches):
    import importlib.util, pyarrow as pa
    for _ in batches:
        yield pa.RecordBatch.from_arrays([pa.array([importlib.util.find_spec("tabforge") is not None])], ["found"])

assert not spark.range(1).mapInArrow(found, "found boolean").first()[0]
from tabforge.plans import churn, digits, passengers
from tabforge.plans.mlp_scoring import score_mlp
history = digits.cnn_training(spark, sys.argv[2], epochs=2).collect()
assert [r["epoch"] for r in history] == [1, 2], history
assert digits.digit_submission(spark, sys.argv[2], epochs=1).count() > 0
assert churn.mlp_classifier(spark, sys.argv[2], epochs=1).count() > 0
model, _, _ = passengers.gated_training(spark, sys.argv[2], attempts=1, max_passes=2)
test = passengers.model_frame(passengers.read_table(spark, sys.argv[2], "passenger_test"))
assert score_mlp(test, model, "PassengerId", "features").count() > 0
"""


def test_networks_need_no_package_on_the_workers(small, scratch_dir):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(Path(__file__).parents[1]), small], cwd=scratch_dir, env=env,
                          capture_output=True, text=True, timeout=900)
    assert done.returncode == 0, done.stderr[-3000:]
