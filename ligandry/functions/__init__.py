"""Row-level Spark SQL expressions. None of them triggers a shuffle."""
