"""Language model inference: prompts, checkpointed model calls and recorded replies."""
