"""The batch job: raw pharmacies, claims and reverts in; three reports (and optionally a
staging snapshot of the cleaned tables) out.

Plan. Validation runs in the scan stage. Claims are flagged against the distinct valid revert
ids (one shuffle on ``claim_id``), then joined to the pharmacy dimension (broadcast by adaptive
execution when its measured size allows, else a shuffled join). The flagged claims feed all
three reports, so they are persisted once; each report then aggregates with partial
aggregation and ranks only aggregated rows. Staging writes never feed back into the reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from rxrecon import schemas
from rxrecon.operators import cleaning, reconcile, reports
from rxrecon.sources import csv_files, json_files, sinks

REPORT_NAMES = ("metrics_by_npi_ndc", "top2_chains_by_ndc", "most_common_quantities_by_ndc")
REPORT_ORDER = {
    "metrics_by_npi_ndc": ["npi", "ndc"],
    "top2_chains_by_ndc": ["ndc"],
    "most_common_quantities_by_ndc": ["ndc"],
}
REPORT_SCHEMAS = {
    "metrics_by_npi_ndc": schemas.METRICS,
    "top2_chains_by_ndc": schemas.CHEAPEST_CHAINS,
    "most_common_quantities_by_ndc": schemas.COMMON_QUANTITIES,
}


@dataclass
class JobFrames:
    """The cleaned tables and the three reports of one run (all lazy)."""

    pharmacies: DataFrame
    claims_with_chain: DataFrame
    matched_reverts: DataFrame
    flagged: DataFrame
    reports: dict[str, DataFrame]


def build(raw_claims: DataFrame, raw_reverts: DataFrame, raw_pharmacies: DataFrame, k: int = 5, persist: bool = True) -> JobFrames:
    """Clean, reconcile and report; ``raw_*`` carry the raw text columns of each input."""
    pharmacies = cleaning.clean_pharmacies(raw_pharmacies)
    claims = cleaning.clean_claims(raw_claims)
    reverts = cleaning.clean_reverts(raw_reverts)
    flagged = reconcile.flagged_claims(claims, pharmacies, reverts)
    if persist:
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    with_chain = flagged.drop("is_reverted")
    active = reconcile.active_claims(flagged)
    return JobFrames(
        pharmacies=pharmacies,
        claims_with_chain=with_chain,
        matched_reverts=reconcile.match_reverts(reverts, with_chain),
        flagged=flagged,
        reports={
            "metrics_by_npi_ndc": reports.pharmacy_drug_metrics(flagged),
            "top2_chains_by_ndc": reports.cheapest_chains(active),
            "most_common_quantities_by_ndc": reports.common_quantities(active, k),
        },
    )


def write_reports(
    frames: JobFrames, outdir: str, names: tuple[str, ...] = REPORT_NAMES, report_layout: str = "lines", compression: str = "none"
) -> dict[str, str]:
    """Write the named reports below ``outdir`` (each replaces its folder); returns their paths."""
    paths = {}
    for name in names:
        path = f"{outdir.rstrip('/')}/{name}"
        sinks.write_json_report(frames.reports[name], path, REPORT_ORDER[name], layout=report_layout, compression=compression)
        paths[name] = path
    return paths


def write_staging(frames: JobFrames, staging_dir: str) -> dict[str, str]:
    """Write the cleaned pharmacies (CSV npi,chain), kept claims and matched reverts (JSON)."""
    base = staging_dir.rstrip("/")
    paths = {"pharmacies": f"{base}/pharmacies", "claims": f"{base}/claims", "reverts": f"{base}/reverts"}
    sinks.write_csv_snapshot(frames.pharmacies, paths["pharmacies"])
    sinks.write_json_snapshot(frames.claims_with_chain, paths["claims"])
    sinks.write_json_snapshot(frames.matched_reverts, paths["reverts"])
    return paths


def read_report(spark: SparkSession, outdir: str, name: str, report_layout: str = "lines") -> DataFrame:
    """Read back one written report with its declared schema."""
    return sinks.read_json_report(spark, f"{outdir.rstrip('/')}/{name}", REPORT_SCHEMAS[name], layout=report_layout)


def read_delivered_files(spark: SparkSession, pharmacies_dir: str, claims_dir: str, reverts_dir: str, layout: str = "auto"):
    """Raw claims, reverts and pharmacies from delivery folders (object records only).

    ``layout`` selects how event files are read (see ``json_files.scan_event_files``).
    """

    def split(path: str) -> tuple[str, str]:
        path = path.rstrip("/")
        root, _, folder = path.rpartition("/")
        return root or ".", folder

    c_root, c_folder = split(claims_dir)
    r_root, r_folder = split(reverts_dir)
    p_root, p_folder = split(pharmacies_dir)
    claims = json_files.object_records(
        json_files.scan_event_files(spark, c_root, c_folder, schemas.RAW_CLAIM_FIELDS, layout), schemas.RAW_CLAIM_FIELDS
    )
    reverts = json_files.object_records(
        json_files.scan_event_files(spark, r_root, r_folder, schemas.RAW_REVERT_FIELDS, layout), schemas.RAW_REVERT_FIELDS
    )
    pharmacies = csv_files.scan_pharmacy_files(spark, p_root, p_folder)
    return claims, reverts, pharmacies


def run(
    spark: SparkSession,
    pharmacies_dir: str,
    claims_dir: str,
    reverts_dir: str,
    outdir: str,
    staging_dir: str | None = None,
    k: int = 5,
    layout: str = "auto",
    report_layout: str = "lines",
) -> JobFrames:
    """The whole batch run from delivery folders to report folders; staging when ``staging_dir`` is given.

    ``layout`` chooses how event files are read, ``report_layout`` how reports are written
    (JSON Lines or JSON arrays).
    """
    claims, reverts, pharmacies = read_delivered_files(spark, pharmacies_dir, claims_dir, reverts_dir, layout)
    frames = build(claims, reverts, pharmacies, k=k)
    try:
        if staging_dir:
            write_staging(frames, staging_dir)
        write_reports(frames, outdir, report_layout=report_layout)
    finally:
        frames.flagged.unpersist()
    return frames


def run_on_tables(
    raw_claims: DataFrame, raw_reverts: DataFrame, raw_pharmacies: DataFrame, outdir: str, k: int = 5, compression: str = "none"
) -> JobFrames:
    """The batch run on decoded tables: clean, reconcile and write all three reports once."""
    frames = build(raw_claims, raw_reverts, raw_pharmacies, k=k)
    try:
        write_reports(frames, outdir, compression=compression)
    finally:
        frames.flagged.unpersist()
    return frames
