"""jobledger: operations analytics for project-based contractors on PySpark.

Raw ERP exports go in as text; the library cleans and types them, quarantines
bad rows with a reason, builds a star schema, computes cost, margin, billing,
safety, procurement and cash metrics, gates publication on data-quality checks
and ranks projects for the weekly alert. Everything is a DataFrame
transformation planned by Catalyst.
"""

from jobledger.params import Params
from jobledger.plans.warehouse import Warehouse

__all__ = ["Params", "Warehouse"]
