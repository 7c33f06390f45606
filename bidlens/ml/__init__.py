"""Click-model preparation, transforms, linear algebra, resampling and models."""
