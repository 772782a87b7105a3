"""Catalogs of metagenome-assembled genomes (MAGs) on Apache Spark."""

import sys

from pyspark import cloudpickle

from binatlas.functions.lineage import split_lineage
from binatlas.functions.numbers import to_number
from binatlas.jobs.mag_table import run_mag_table_job
from binatlas.jobs.read_audit import audit_read_sets
from binatlas.operators.catalog import build_mag_table
from binatlas.session import build_session
from binatlas.sources.delivery import (
    Delivery,
    load_binning,
    load_coverage,
    load_taxonomy,
)
from binatlas.sources.tables import Tables

__all__ = [
    "Delivery",
    "Tables",
    "audit_read_sets",
    "build_mag_table",
    "build_session",
    "load_binning",
    "load_coverage",
    "load_taxonomy",
    "run_mag_table_job",
    "split_lineage",
    "to_number",
]

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
