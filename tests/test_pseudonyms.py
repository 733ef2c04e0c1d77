import datetime as dt
import hashlib
import hmac
import subprocess
import sys
from pathlib import Path

import pytest

from tablesync.operators.pseudonyms import pseudonymise

SECRET = "only made up for this test"  # not a credential
SCHEMA = "member_id long, open_id string, nickname string, birthday date, points int"
ROWS = [(at, account, "n", dt.date(1990, 1, 1), at) for at, account in enumerate(["a", "A", " a", "", None, "a", "店" * 50])]


def token(account, secret=SECRET):
    return account and hmac.new(secret.encode(), account.encode(), hashlib.sha256).hexdigest()


def test_tokens_are_keyed_and_the_rest_stays(spark):
    found = pseudonymise(spark.createDataFrame(ROWS, SCHEMA), SECRET).orderBy("member_id")
    assert found.schema.simpleString() == "struct<member_id:bigint,open_id:string,nickname:string,birthday:date,points:int>"
    assert [tuple(row) for row in found.collect()] == [(at, token(account), None, None, at) for at, account, *_ in ROWS]
    other = pseudonymise(spark.createDataFrame(ROWS, SCHEMA), SECRET + "!").orderBy("member_id")
    assert other.first()["open_id"] == token("a", SECRET + "!")


@pytest.mark.parametrize("secret", ["", "short", "x" * 65])
def test_unfit_secrets_are_refused(spark, secret):
    with pytest.raises(ValueError) as error:
        pseudonymise(spark.createDataFrame(ROWS, SCHEMA), secret)
    assert not secret or secret not in str(error.value)


LOGGED = """
import sys
from pyspark.sql import SparkSession
from tablesync.operators.pseudonyms import pseudonymise
folder, secret = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.dir", "file://" + folder).config("spark.eventLog.compress", "false").config("spark.sql.warehouse.dir", folder + "/warehouse").getOrCreate())
rows = pseudonymise(spark.createDataFrame([(1, "a"), (2, "b")], "id long, open_id string"), secret)
rows.write.saveAsTable("copy")
rows.collect()
for mode in ("extended", "codegen", "formatted", "cost"):
    rows.explain(mode)
spark.stop()
"""


def test_the_secret_is_in_no_plan_and_no_log(tmp_path):
    run = subprocess.run([sys.executable, "-c", LOGGED, str(tmp_path), SECRET], capture_output=True, text=True, timeout=300, cwd=Path(__file__).parents[1])
    assert run.returncode == 0, run.stderr
    logs = "".join(path.read_text(errors="ignore") for path in tmp_path.rglob("*") if path.is_file() and "warehouse" not in path.parts)
    assert "SparkListenerSQLExecutionStart" in logs and "sha2" in logs and "sha2" in run.stdout
    for mask in (0, 0x36, 0x5C):
        key = bytes(byte ^ mask for byte in SECRET.encode())
        for form in (key.decode(), key.hex(), key.hex().upper(), ", ".join(map(str, key)), " ".join(f"{byte:02X}" for byte in key)):
            assert form not in logs + run.stdout + run.stderr
