from tests.conftest import data_root, odd_dir, sf001, sf0001, spark  # noqa: F401
