"""Delivery-anchored features, audits and analyses of postpartum hemorrhage, on Spark."""

from natalytics.config import Site, StudyPeriod
from natalytics.operators.specification import Specification
from natalytics.session import build_session
from natalytics.sources.named import NamedTables
from natalytics.sources.source import Frames
from natalytics.sources.stored import StoredTable
from natalytics.sources.warehouse import Warehouse
from natalytics.study import Study

__all__ = [
    "Frames",
    "NamedTables",
    "Site",
    "Specification",
    "StoredTable",
    "Study",
    "StudyPeriod",
    "Warehouse",
    "build_session",
]
