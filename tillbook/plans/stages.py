"""Run a resumable sequence of jobs on one shop dataset.

Each stage publishes its tables and its completion marker in a single version. Stages are therefore
atomic, and a restart resumes after the last completed stage.
"""

from collections.abc import Callable, Sequence

from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.scratch import scratch_scope

Stage = Callable[[Draft], object]


def run_stages(
    run_id: str,
    source: Dataset,
    output: Dataset,
    stages: Sequence[Stage],
    resume: bool = True,
) -> Dataset:
    """Run and publish each stage to ``output``, skipping those already completed for ``run_id``."""
    is_resuming = resume and output.notes.get("run_over") == run_id
    current, completed_count = (
        (output, output.notes["stages_finished"]) if is_resuming else (source, 0)
    )
    for stage_no, stage in enumerate(
        stages[completed_count:], start=completed_count + 1
    ):
        draft = current.draft(output.root)
        with scratch_scope():
            stage(draft)
        current = draft.publish(run_over=run_id, stages_finished=stage_no)
    return current
