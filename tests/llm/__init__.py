"""Tests for the corpus operators. All texts, addresses and keys are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")
