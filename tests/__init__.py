"""Tests for the cohortscope library."""

import pytest

pytest.register_assert_rewrite("tests.support", "tests.fit_checks")
