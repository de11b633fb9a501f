"""Item-based collaborative filtering on Spark."""

from corate.operators.recommender import Recommender, recommend
from corate.plans.chain import run_chain
from corate.session import build_session

__all__ = ["Recommender", "build_session", "recommend", "run_chain"]
