"""Image-file link queries against their reference SQL."""

import pytest

from pulmo.plans import files
from tests.sql_check import assert_same

PAIRS = {
    "scan_image_catalog": (files.scan_image_catalog, files.SCAN_IMAGE_CATALOG_SQL),
    "attach_paths": (files.attach_paths, files.ATTACH_PATHS_SQL),
    "catalog_coverage": (files.catalog_coverage, files.CATALOG_COVERAGE_SQL),
    "cohort_missing_files": (files.cohort_missing_files, files.COHORT_MISSING_FILES_SQL),
    "duplicate_image_names": (files.duplicate_image_names, files.DUPLICATE_IMAGE_NAMES_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    fn, sql = PAIRS[name]
    assert_same(fn(spark, data_dir), sql, data_dir)
