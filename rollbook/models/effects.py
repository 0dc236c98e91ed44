"""Estimate student attendance adjusted for site-day effects.

Presence is modelled as ``mean + a[student] + b[site-day]`` with a ridge penalty on every effect.
Given ``b``, each student's ``a`` has a closed form. Substituting it leaves a linear system
``S b = t`` over site-days alone, which is solved by preconditioned conjugate gradients. ``S`` is
never materialised: each matrix-vector product is one pass over the observations. All vectors are
DataFrames, and only scalar aggregates such as inner products are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.attendance import PRESENT
from rollbook.functions.expressions import (
    column_map,
    all_not_null,
    literal,
    aliased_columns,
)
from rollbook.sources.schemas import ENROLLED_DAY, SITE_DAY
from rollbook.sources.sizing import hint_join_by_size
from rollbook.sources.storage import IterationState, materialize_with_metrics

_STUDENT_WINDOW = "OVER (PARTITION BY student_id)"
# Errors below this are indistinguishable from floating-point rounding in the sums.
_MIN_ERROR = 1e-13


def estimate_adjusted_presence(
    history_df: DataFrame,
    penalty: float = 20.0,
    tolerance: float = 5e-4,
    max_iterations: int = 500,
) -> DataFrame:
    """Return each student's raw ``present_share`` and ``adjusted_share`` (``mean + a``).

    ``tolerance`` bounds the relative error of every adjusted share against the exact solution.
    """
    counts_df = (
        history_df.filter(all_not_null("student_id", "is_present"))
        .groupBy(ENROLLED_DAY)
        .agg(*aliased_columns(n="count(*)", present=f"count_if({PRESENT})"))
        .withColumns(
            column_map(student_weight=f"sum(n) {_STUDENT_WINDOW} + {literal(penalty)}")
        )
        .persist()
    )
    try:
        solver = _SiteDaySolver(counts_df, penalty, max_iterations)
        abs_tolerance = tolerance * solver.mean / 4
        while True:
            solver.refine(max(abs_tolerance, _MIN_ERROR))
            students_df, min_share = materialize_with_metrics(
                solver.students(), "min(abs(adjusted_share))"
            )
            abs_tolerance = tolerance * (min_share or 0)
            if solver.error_bound <= max(abs_tolerance, _MIN_ERROR):
                return students_df
    finally:
        counts_df.unpersist()


class _SiteDaySolver:
    """Preconditioned conjugate gradient solver for the site-day effects.

    The state has a row per site-day with its ``effect``, ``residual``, preconditioned residual
    (``guess``) and search ``direction``, and the ``diagonal`` and ``row_sum`` of ``S``. As ``S`` is
    diagonally dominant with no positive off-diagonal entries, the error of every effect is bounded
    by ``max(abs(residual) / row_sum)``.
    """

    def __init__(self, counts_df: DataFrame, penalty: float, max_iterations: int):
        self._cells = counts_df
        self._penalty = literal(penalty)
        self._steps_left = max_iterations
        self._scratch = IterationState(counts_df.sparkSession)
        (self.mean,) = counts_df.selectExpr(
            "coalesce(sum(present) / sum(n), 0)"
        ).first()

        centred_presence = f"(present - n * {literal(self.mean)})"
        student_effect = f"sum({centred_presence}) {_STUDENT_WINDOW} / student_weight"
        self._state, self._size = self._scratch.advance(
            counts_df.withColumns(column_map(own_level=student_effect))
            .groupBy(SITE_DAY)
            .agg(
                *aliased_columns(
                    residual=f"sum({centred_presence} - n * own_level)",
                    diagonal=f"{self._penalty} + sum(n * (1 - n / student_weight))",
                    row_sum=f"{self._penalty} * (1 + sum(n / student_weight))",
                )
            )
            .withColumns(
                column_map(
                    guess=_apply_preconditioner("residual"), effect="0D", direction="0D"
                )
            ),
            "count(*)",
        )
        self._energy = 0.0
        self._turn()

    def refine(self, abs_tolerance: float) -> None:
        """Iterate until the error bound on every effect is at most ``abs_tolerance``."""
        while self.error_bound > abs_tolerance:
            if not self._steps_left:
                raise ArithmeticError(
                    f"effects did not converge; error up to {self.error_bound}"
                )
            self._steps_left -= 1
            self._advance()
            self._turn()

    def students(self) -> DataFrame:
        """Return per-student attendance metrics given the current site-day effects."""
        mean = literal(self.mean)
        student_effect = f"sum(present - n * ({mean} + effect)) / max(student_weight)"
        return (
            self._cells_with("effect")
            .groupBy("student_id")
            .agg(
                *aliased_columns(
                    num_rows="sum(n)",
                    present_share="sum(present) / sum(n)",
                    adjusted_share=f"{mean} + {student_effect}",
                )
            )
        )

    def _advance(self) -> None:
        """Update the effects and residuals by an exact line search along the search direction."""
        student_adjustment = f"sum(n * direction) {_STUDENT_WINDOW} / student_weight"
        product = f"sum(n * (direction - absorbed)) + {self._penalty} * max(direction)"
        state_df, curvature = self._scratch.advance(
            self._cells_with("direction")
            .withColumns(column_map(absorbed=student_adjustment))
            .groupBy(SITE_DAY)
            .agg(*aliased_columns(product=product))
            .join(hint_join_by_size(self._state, self._size), SITE_DAY)
            .withColumns(column_map(solved_product=_apply_preconditioner("product"))),
            "sum(direction * product)",
        )
        step_size = literal(self._energy / curvature)
        self._state = state_df.withColumns(
            column_map(
                effect=f"effect + {step_size} * direction",
                residual=f"residual - {step_size} * product",
                guess=f"guess - {step_size} * solved_product",
            )
        ).drop("product", "solved_product")

    def _turn(self) -> None:
        """Update the error bound and compute the next conjugate search direction."""
        residual_dot, self.error_bound = self._state.selectExpr(
            "coalesce(sum(residual * guess), 0)",
            "coalesce(max(abs(residual) / row_sum), 0)",
        ).first()
        beta = literal(residual_dot / self._energy if self._energy else 0.0)
        self._state = self._state.withColumns(
            column_map(direction=f"guess + {beta} * direction")
        )
        self._energy = residual_dot

    def _cells_with(self, column: str) -> DataFrame:
        site_day_df = self._state.selectExpr(*SITE_DAY, column)
        return self._cells.join(hint_join_by_size(site_day_df, self._size), SITE_DAY)


def _apply_preconditioner(column: str) -> str:
    """Return SQL that applies a Jacobi preconditioner with a per-site correction to ``column``.

    Students mostly stay at one site, so raising its site-day effects and lowering its student
    effects barely changes the fit. Without the correction, those directions converge slowest.
    """
    site_window = "OVER (PARTITION BY site_id)"
    return f"{column} / diagonal + sum({column}) {site_window} / sum(row_sum) {site_window}"
