"""Names of streamed batches."""


def batch_tag(checkpoint: str, batch_id: int) -> str:
    """A batch's name in the progress log of a store.  Batch numbers start anew with
    each checkpoint, so the checkpoint is part of the name."""
    return f"{checkpoint.rstrip('/')}#{batch_id}"
