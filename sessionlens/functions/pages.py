"""Page categories of request paths.

Two rules exist.  The cluster rule drops the query string first and then
looks at the first path segment; the local rule splits first, so a root of
``?x`` becomes ``__qparam__`` and ``/`` counts as an empty-named page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlens.constants import EXCLUDED_ROOTS, LOCAL_EXCLUDED_ROOTS, TRACKED_PAGES


def page_of_path(path: Column, exact_profile: bool = False) -> Column:
    """Cluster page rule: the page category of ``path``, null if not a pageview.

    The path is cut at its first ``?`` (a ``#`` fragment stays) and split on
    ``/``; the root is the first segment after the leading slash.  A root that
    starts with ``profile`` (equals it, with ``exact_profile``) is replaced by
    the third segment when there is one.  Empty and excluded results are null.
    """
    segs = F.split(F.substring_index(path, "?", 1), "/", -1)
    root = F.get(segs, 1)
    third = F.get(segs, 3)
    is_profile = (root == F.lit("profile")) if exact_profile else root.startswith("profile")
    page = F.when(is_profile & third.isNotNull(), third).otherwise(root)
    return F.when((page != "") & ~page.isin(*EXCLUDED_ROOTS), page)


def page_of_path_local(path: Column) -> Column:
    """Local page rule: split on ``/`` before the query is dropped."""
    segs = F.split(path, "/", -1)
    root = F.get(segs, 1)
    third = F.get(segs, 3)
    cut_root = F.substring_index(root, "?", 1)
    by_profile = F.when(cut_root.startswith("profile") & third.isNotNull(),
                        F.substring_index(third, "?", 1)).otherwise(cut_root)
    return (
        F.when(root.startswith("?"), F.lit("__qparam__"))
        .when(root.isin(*LOCAL_EXCLUDED_ROOTS), F.lit(None).cast("string"))
        .otherwise(by_profile)
    )


def landing_path(path: Column) -> Column:
    """A path without its query string."""
    return F.substring_index(path, "?", 1)


def page_counters(page: Column, pages=TRACKED_PAGES) -> list[Column]:
    """One ``pv_<page>`` count per tracked page, for use inside ``agg``."""
    return [F.count_if(page == F.lit(p)).alias(f"pv_{p}") for p in pages]
