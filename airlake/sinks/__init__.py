"""Writers: topics, serving tables, document collections, CSV, predictions."""

from airlake.sinks.writers import (
    append_predictions,
    append_predictions_jdbc,
    export_csv,
    publish,
    replace_documents,
    replace_serving,
)

__all__ = ["append_predictions", "append_predictions_jdbc", "export_csv", "publish", "replace_documents",
           "replace_serving"]
