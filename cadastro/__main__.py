"""Command line: run the registry batch or one report.

    python -m cadastro lote --empresas 'in/empresas/*.csv' \\
        --estabelecimentos 'in/estabelecimentos/*.csv' --socios 'in/socios/*.csv' --saida out/

    python -m cadastro relatorio establishments.top_municipalities_per_state \\
        --tabelas /data/registry --saida out/top_municipios

Under ``spark-submit`` the cluster's master and settings apply; run directly,
the session is local.
"""

from __future__ import annotations

import argparse
import importlib

from cadastro.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cadastro", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="comando", required=True)

    lote = sub.add_parser("lote", help="load the three export tables, publish every layout and run the reports")
    lote.add_argument("--empresas", required=True, help="company export files (path or glob)")
    lote.add_argument("--estabelecimentos", required=True, help="establishment export files (path or glob)")
    lote.add_argument("--socios", required=True, help="partner export files (path or glob)")
    lote.add_argument("--saida", required=True, help="output folder (replaced outputs)")

    rel = sub.add_parser("relatorio", help="run one report, e.g. establishments.top_municipalities_per_state")
    rel.add_argument("nome", help="<module>.<function> under cadastro.plans")
    rel.add_argument("--tabelas", required=True, help="folder holding <table>.parquet")
    rel.add_argument("--saida", help="write the result as Parquet here instead of showing it")

    args = parser.parse_args(argv)
    spark = build_session("cadastro")
    if args.comando == "lote":
        from cadastro.plans.pipelines import run_registry_batch

        inputs = {"empresas": args.empresas, "estabelecimentos": args.estabelecimentos, "socios": args.socios}
        run_registry_batch(spark, inputs, args.saida).show(truncate=False)
    else:
        module_name, _, function_name = args.nome.rpartition(".")
        report = getattr(importlib.import_module(f"cadastro.plans.{module_name}"), function_name)
        result = report(spark, args.tabelas)
        if args.saida:
            result.write.mode("overwrite").parquet(args.saida)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
