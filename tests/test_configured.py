"""The report batch run from a configuration."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.plans.configured import INPUT_KEYS, OUTPUT_KEYS, MissingKeyError, configured_report_run, main
from crashlens.sources import load_table


def test_every_file_and_folder_is_configured(spark, odd, capsys):
    root = tempfile.mkdtemp(prefix="crashlens-test-")
    config = {key: f"{root}/{key}" for key in (*INPUT_KEYS, *OUTPUT_KEYS)}
    rows = {}
    for key, table in INPUT_KEYS.items():
        df = load_table(spark, odd, table)
        rows[key] = df.count()
        if table == "charges":  # free text with line breaks, made up for the test
            df = df.withColumn("CHARGE", F.replace("CHARGE", F.lit(" "), F.lit("\n")))
        df.write.csv(config[key], header=True, quoteAll=True, escape='"', nullValue=r"\N", emptyValue='""')
    got = {r["config_key"]: (r["kind"], r["row_count"]) for r in configured_report_run(spark, config).collect()}
    assert {key: got[key] for key in INPUT_KEYS} == {key: ("input", n) for key, n in rows.items()}
    assert got["output_path_analysis1"] == ("output", 1) and got["output_path_analysis10"][1] <= 5
    assert len(got) == 16
    file = f"{root}/reports.json"
    with open(file, "w", encoding="utf-8") as out:
        json.dump(config, out)
    assert main([file]) == 0
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert sorted((kind, int(n), path) for kind, n, path in lines) == sorted((*got[key], path) for key, path in config.items())


def test_a_missing_key_is_named(spark):
    config = dict.fromkeys((*INPUT_KEYS, *OUTPUT_KEYS), "/nowhere")
    del config["output_path_analysis7"]
    with pytest.raises(MissingKeyError, match="output_path_analysis7"):
        configured_report_run(spark, config)
