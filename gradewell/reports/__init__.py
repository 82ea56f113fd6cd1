"""Standard Spark SQL reports and a runner for both these reports and ad hoc queries."""
