"""Reports and jobs. Each module holds functions of DataFrames, the ``run_*`` entry points that
read a warehouse folder, and SQL statements of the same results used to test them."""
