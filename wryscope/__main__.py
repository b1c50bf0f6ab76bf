from wryscope.cli import main

main()
