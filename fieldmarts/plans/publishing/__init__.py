"""Multi-table publishing jobs: lake exports, marts, database copies and SQL access."""
