${category_progress}
