"""Column-expression helpers. Everything here builds Spark ``Column`` objects, so the
work runs inside whole-stage code generation rather than in Python."""
