"""Text corpus preparation for language model training: filtering, scanning, deduplication, selection and packing.

Nothing else in the library depends on this subpackage. :mod:`supplycast.llm.jobs` applies each operator to
the tables in a directory.
"""

from supplycast import errors
from supplycast.operators.shipping import register_module_by_value

register_module_by_value(__name__)
register_module_by_value(errors.__name__)
