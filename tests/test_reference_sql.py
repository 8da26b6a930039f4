"""Every query with a reference statement returns exactly the statement's rows.

Runs on the smallest scale and on the small copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import mismatch
from tests.conftest import data_dir
from venuescope.operators.reference_sql import REFERENCE_SQL
from venuescope.plans import answers

# Streaming queries need their input delivered as files; they are checked elsewhere.
NAMES = sorted(n for n in REFERENCE_SQL if hasattr(answers, n))


def _scales():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("scale", _scales())
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, scale):
    source_dir = data_dir(scale)
    df = getattr(answers, name)(spark, source_dir)
    assert mismatch(df, source_dir, REFERENCE_SQL[name]) is None
