"""The command line runs a report by name and writes it."""

import tempfile

from cadastro.__main__ import main
from cadastro.plans import establishments


def test_report_from_the_command_line(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="cadastro-cli-") + "/r"
    main(["relatorio", "establishments.top_municipalities_per_state", "--tabelas", base, "--saida", out])
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, establishments.top_municipalities_per_state(spark, base).collect()))
