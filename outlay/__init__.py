"""Budget execution analytics on Spark: from delivered archives to published rankings."""

from outlay.scope import Scope

__all__ = ["Scope"]
