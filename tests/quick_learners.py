"""The five learners with reduced tree counts, for fast tests of the training workflow."""

from dataclasses import dataclass, replace

from tillroll.operators.learners import LEARNERS

FAST_LEARNERS = {
    name: replace(learner, trees=5) if hasattr(learner, "trees") else learner
    for name, learner in LEARNERS.items()
}


@dataclass(frozen=True)
class FailingLearner:
    def fit(self, training):
        raise ArithmeticError("made-up failure")
