"""Per-key exponential smoothing: each new amount is averaged with the previous result.

The result is truncated to an integer at every step, so it is order-dependent and has no closed
form. The state for each key is ``(label of its first row, smoothed value)``.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

from weirline.operators.keyed_process import KeyedProcess, BlockSummarizer

SmoothingState = tuple[int, int]
BlockSummary = tuple[int, list[int], dict[int, int]]

# Every step halves the distance between two possible results. After 64 steps, all 64-bit initial
# values have converged to one of two adjacent integers.
_CONVERGENCE_STEPS = 64
_MIN_INITIAL_VALUE = -(1 << 63)


def blending(amount: str, label: str = "seq") -> KeyedProcess:
    """Build a smoothing process that emits ``seq``, ``first_<label>`` and ``blended`` per row.

    ``amount`` and ``label`` must name integer columns.
    """
    state_schema = f"first_{label} bigint, blended bigint"
    return KeyedProcess(
        partial(_step, amount, label),
        state_schema=state_schema,
        output_schema=f"seq bigint, {state_schema}",
        shortcut=BlockSummarizer(
            partial(_summarize_block, amount, label), _apply_summary
        ),
    )


def halfway(blended: int, amount: int) -> int:
    """Return the mean of the two values, truncated toward zero."""
    total = blended + amount
    return total // 2 if total >= 0 else -(-total // 2)


def _step(
    amount: str, label: str, state: SmoothingState | None, row: tuple
) -> tuple[SmoothingState, list]:
    first_label, blended = state or (getattr(row, label), getattr(row, amount))
    blended = halfway(blended, getattr(row, amount))
    return (first_label, blended), [(row.seq, first_label, blended)]


def _summarize_block(amount: str, label: str, rows: Iterator[tuple]) -> BlockSummary:
    """Return a block's first label, its leading amounts and a lookup of final values.

    The lookup maps both possible results after the leading amounts to the block's final value.
    """
    head = list(islice(rows, _CONVERGENCE_STEPS))
    amounts = [getattr(row, amount) for row in head]
    lower_bound = reduce(halfway, amounts, _MIN_INITIAL_VALUE)
    lower_result = lower_bound
    upper_result = lower_bound + 1
    for row in rows:
        lower_result = halfway(lower_result, getattr(row, amount))
        upper_result = halfway(upper_result, getattr(row, amount))
    return (
        getattr(head[0], label),
        amounts,
        {lower_bound: lower_result, lower_bound + 1: upper_result},
    )


def _apply_summary(
    state: SmoothingState | None, summary: BlockSummary
) -> SmoothingState:
    block_first_label, amounts, final_values = summary
    first_label, blended = state or (block_first_label, amounts[0])
    blended = reduce(halfway, amounts, blended)
    return first_label, (
        final_values[blended] if len(amounts) == _CONVERGENCE_STEPS else blended
    )
