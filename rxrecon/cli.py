"""Command line for the batch report job, for ``spark-submit`` or ``python -m rxrecon.cli``.

    python -m rxrecon.cli --pharmacies-dir data/pharmacies --claims-dir data/claims \\
        --reverts-dir data/reverts --outdir outputs [--staging-dir staging]

Writes ``metrics_by_npi_ndc``, ``top2_chains_by_ndc`` and ``most_common_quantities_by_ndc``
below ``--outdir`` (one folder of JSON records each) and, with ``--staging-dir``, the cleaned
pharmacies, kept claims and matched reverts.
"""

from __future__ import annotations

import argparse

from rxrecon.plans import report_job
from rxrecon.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Validate, reconcile and report pharmacy claims and reverts.")
    parser.add_argument("--pharmacies-dir", required=True, help="folder of pharmacy CSV files")
    parser.add_argument("--claims-dir", required=True, help="folder of claim JSON files (arrays or JSON Lines)")
    parser.add_argument("--reverts-dir", required=True, help="folder of revert JSON files (arrays or JSON Lines)")
    parser.add_argument("--outdir", default="outputs", help="folder for the three reports")
    parser.add_argument("--staging-dir", default=None, help="also write the cleaned tables here")
    parser.add_argument("--top-quantities", type=int, default=5, help="quantities listed per drug")
    parser.add_argument(
        "--layout", choices=["auto", "lines", "array"], default="auto",
        help="event files: auto-detect arrays or JSON Lines per file, lines (splittable), or array",
    )
    parser.add_argument(
        "--report-layout", choices=["lines", "array"], default="lines",
        help="reports as JSON Lines part files or as sorted JSON arrays",
    )
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name="rxrecon-report-job")
    report_job.run(
        spark,
        args.pharmacies_dir,
        args.claims_dir,
        args.reverts_dir,
        args.outdir,
        staging_dir=args.staging_dir,
        k=args.top_quantities,
        layout=args.layout,
        report_layout=args.report_layout,
    )
    for name in report_job.REPORT_NAMES:
        print(f"{args.outdir.rstrip('/')}/{name}")


if __name__ == "__main__":
    main()
