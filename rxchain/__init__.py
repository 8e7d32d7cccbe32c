"""rxchain: supply-chain risk and anomaly analytics on Spark.

Operators are plain functions from DataFrames to a DataFrame; jobs in
``rxchain.plans`` chain them over the order, shipment, stock and detector
tables; ``rxchain.streaming`` keeps the same results up to date as feeds
arrive.
"""

from rxchain.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
