"""Models are fitted to convergence. Spark ML requires an iteration limit, and reaching it is treated as an error."""

MAX_ITERATIONS = 10_000


def require_convergence(iterations: int) -> None:
    """Raise ``ArithmeticError`` if a fit reached the iteration limit."""
    if iterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the fit has not converged after {iterations} iterations"
        )
