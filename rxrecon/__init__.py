"""rxrecon: Spark jobs that validate, reconcile and report pharmacy claims and their reversals.

Pharmacies arrive as CSV files, claims and reverts as JSON files (arrays or JSON Lines).
The library validates every record, keeps claims of known pharmacies, flags claims that a
revert cancels and produces the reports a pricing team reads: fills, reverts and prices per
pharmacy and drug; the cheapest chains per drug; and the most common dispensed quantities.

Every operator is a lazy function from DataFrames to a DataFrame built from native Spark
expressions, so Catalyst plans the whole job and the same code runs on a laptop or a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
