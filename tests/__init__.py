"""Library test suite. Enables pytest assertion rewriting so that shared helpers report values on failure."""

import pytest

pytest.register_assert_rewrite("tests.brute_force", "tests.comparing")
