SELECT * FROM ({exploration_splits}) WHERE split = 'train'
