"""Student's t-test, evaluated inside the JVM."""

_MIN_P_VALUE = "1e-300D"


def t_statistic(mean: str, std: str, n: str) -> str:
    """Compute the t-statistic of ``n`` paired differences."""
    return f"try_divide({mean}, try_divide({std}, sqrt({n})))"


def two_sided_p_value(t: str, dof: str) -> str:
    """Compute the two-sided p-value of ``t`` using the regularized incomplete beta function bundled with Spark."""
    x = f"try_divide(double({dof}), ({dof}) + {t} * {t})"
    beta = f"try_reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', {x}, ({dof}) / 2D, 0.5D)"
    return f"if({t} IS NULL, NULL, double({beta}))"


def flush_tiny_p_value(p: str) -> str:
    """Flush a p-value to zero when it is close to underflow, where a double loses precision."""
    return f"if({p} < {_MIN_P_VALUE}, 0D, {p})"


def format_test_result(label: str, t: str, p: str) -> str:
    """Format a test result as one line, with t to four decimals and p in scientific notation."""
    result = f"format_string('%s: t = %.4f, p = %.4e', {label}, {t}, {p})"
    return f"if({t} IS NULL, concat({label}, ': no test possible'), {result})"
