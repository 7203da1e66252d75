import os

import pytest

# Starting Spark forks, and OpenBLAS can deadlock in a large factorisation after a fork. Set this before importing NumPy.
os.environ["OPENBLAS_NUM_THREADS"] = "1"

pytest.register_assert_rewrite("tests.support")
