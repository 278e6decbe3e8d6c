"""grossnet: a Spark retail sales warehouse.

From order lines it builds a monthly star schema, a rule-based demand
forecast, tiered discounts and costs, and a gross-to-net revenue waterfall,
then answers fiscal-calendar reports, profitability and forecast-accuracy
measures, data-quality checks and maintenance jobs on top of them.

All work is expressed with the DataFrame API so Catalyst plans it and
executors run it; money stays in exact decimals throughout.
"""

from grossnet.config import DEFAULT_CONFIG, WarehouseConfig
from grossnet.plans.warehouse import Warehouse

__all__ = ["DEFAULT_CONFIG", "Warehouse", "WarehouseConfig"]
