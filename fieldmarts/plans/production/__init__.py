"""Daily production report jobs: totals, trends, labels and late-arriving reports."""
