"""Turn versioned flight meal bookings into caterer orders, and keep those orders in sync."""

from demandsync.config import Horizon, MatchRules, OrderSettings
from demandsync.session import build_session

__all__ = ["Horizon", "MatchRules", "OrderSettings", "build_session"]
