"""Results do not depend on how the data is partitioned or on the grid cell size."""

import pytest

from roadweave import COMPAT, CORRECTED
from roadweave.plans import conflate as C
from roadweave.sources.tables import Inputs
from tests.helpers import spark_rows


@pytest.mark.parametrize("mode", [COMPAT, CORRECTED])
def test_link_ids_do_not_depend_on_partitioning(spark, sf001, mode):
    src = Inputs(spark, sf001)
    a = C.build_links(src.ways().repartition(3), src.nodes().repartition(5), mode)["links"]
    b = C.build_links(src.ways().repartition(17, "highway"), src.nodes().repartition(2), mode)["links"]
    # Ids included: numbering is fixed by the links themselves, not by task layout.
    assert spark_rows(a) == spark_rows(b)


@pytest.mark.parametrize("mode", [COMPAT, CORRECTED])
def test_matches_do_not_depend_on_cell_size(spark, sf001, mode):
    src = Inputs(spark, sf001)
    links = C.build_links(src.ways(), src.nodes(), mode)["links"].cache()
    base = spark_rows(C.match_stops(links, src.stops(), mode))
    for cell_deg in (0.0003, 0.004):
        assert spark_rows(C.match_stops(links, src.stops(), mode, cell_deg=cell_deg)) == base
    links.unpersist()
